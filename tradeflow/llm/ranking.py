"""Places of rows in one overall order, counted by many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.llm.storage import stored

_ROW_BITS = 33  # monotonically_increasing_id numbers a task's rows in its lower 33 bits


def numbered(df: DataFrame, order: list[Column], column: str = "place") -> DataFrame:
    """``df`` with each row's place, from 1, in ``order``.

    Rows are dealt to tasks by ranges of the order, sorted, numbered within
    their task and written to the shared folder; adding up the tasks before
    then needs one small row for each task.
    """
    rows = stored(df, "unnumbered")  # read twice: ranges come from a sample
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt = stored(dealt.withColumn(column, F.monotonically_increasing_id()), "numbered")
    task = F.shiftright(column, _ROW_BITS)
    along = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy(task.alias("task")).agg(F.count("*").alias("rows"))
    before = before.select("task", F.coalesce(F.sum("rows").over(along), F.lit(0)).alias("before"))
    in_task = F.col(column).bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    found = dealt.join(F.broadcast(before), task == before.task)
    return found.select(*df.columns, (F.col("before") + in_task + 1).alias(column))
