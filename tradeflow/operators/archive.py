"""Reports over the Parquet archive of per-run trade snapshots.

Counts of distinct rows inside a group are computed in two steps: rows are
first reduced to distinct (group, row) pairs, hashed on the whole row so a
hot group spreads over many tasks, then counted per group with a map-side
combine. No group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tradeflow.functions.time import run_id_hour, trade_time
from tradeflow.schemas import TRADE_COLUMNS


def well_formed_date(date: Column | str = "date") -> Column:
    """The date text when it is a real ``yyyy-MM-dd HH:mm:ss`` time, else NULL."""
    text = F.col(date) if isinstance(date, str) else date
    return F.when(trade_time(text).isNotNull(), text)


def trade_day(date_col: str = "date") -> Column:
    """``yyyy-MM-dd`` of a well-formed date, else NULL."""
    return F.substring(well_formed_date(date_col), 1, 10)


def run_inventory(archive: DataFrame) -> DataFrame:
    """Per run: rows, distinct rows, well-formed date range and the sorted
    distinct non-NULL exchanges present."""
    per_row = archive.groupBy("run_id", *TRADE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("run_id").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min(well_formed_date()).alias("min_date"),
        F.max(well_formed_date()).alias("max_date"),
        F.array_sort(F.collect_set("exchange")).alias("exchanges"),
    )


def cross_run_duplicates(archive: DataFrame) -> DataFrame:
    """Trade rows archived under at least two distinct runs, with the number
    of runs and the first and last run id."""
    return (
        archive.select("run_id", *TRADE_COLUMNS).distinct()
        .groupBy(*TRADE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("runs"), F.min("run_id").alias("first_run_id"),
             F.max("run_id").alias("last_run_id"))
        .where(F.col("runs") >= 2)
    )


def rerun_detection(archive: DataFrame) -> DataFrame:
    """Hours converted more than once: the run ids sharing an hour prefix."""
    runs = archive.select("run_id").distinct()
    return (
        runs.groupBy(run_id_hour("run_id").alias("hour"))
        .agg(F.count(F.lit(1)).alias("runs"), F.array_sort(F.collect_list("run_id")).alias("run_ids"))
        .where(F.col("runs") >= 2)
    )


def compact_by_day(archive: DataFrame) -> DataFrame:
    """The archive's distinct trade rows with their trade ``day`` (NULL for
    missing or malformed dates): the content of the day-partitioned archive."""
    return archive.select(*TRADE_COLUMNS).distinct().withColumn("day", trade_day())


def compaction_report(archive: DataFrame, compacted: DataFrame) -> DataFrame:
    """Rows per day before (repeats included) and after compaction."""
    before = archive.groupBy(trade_day().alias("day")).agg(F.count(F.lit(1)).alias("rows_before"))
    after = compacted.groupBy("day").agg(F.count(F.lit(1)).alias("rows_after"))
    return before.join(after, before["day"].eqNullSafe(after["day"]), "full").select(
        F.coalesce(before["day"], after["day"]).alias("day"),
        F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
    )
