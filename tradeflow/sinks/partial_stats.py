"""Hourly statistics kept as sums and counts, which add up.

Each archived run has a partition with the sums of the trades it added. New runs
add partitions; no earlier trade is read again. Statistics are computed from the
sums of all runs when the table is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tradeflow.functions.numeric import coerce_numeric
from tradeflow.operators.stats import with_event_time
from tradeflow.schemas import STATS_COLUMNS
from tradeflow.sinks.snapshot import read_or_empty, write_partitioned

_PARTS = "date string, exchange string, type string, " + ", ".join(
    f"{v}_exact decimal(38,8), {v}_sum double, {v}_count long" for v in ("price", "amount")) + ", run_id string"


def _sums(value: str) -> list[Column]:
    """The exact sum, NULL once it is too long, one of doubles, and the count."""
    number = coerce_numeric(value)
    return [F.try_sum(number).alias(f"{value}_exact"), F.sum(number.cast("double")).alias(f"{value}_sum"), F.count(number).alias(f"{value}_count")]


def add_runs(trades: DataFrame, path: str) -> None:
    """Write the sums of each run's new ``trades(run_id, ...)``, replacing those
    the run had, so a repeated call changes nothing."""
    hour = F.concat(F.substring("date", 1, 13), F.lit(":00:00"))
    parts = with_event_time(trades).groupBy("run_id", hour.alias("date"), "exchange", "type").agg(*_sums("price"), *_sums("amount"))
    write_partitioned(parts, path, "run_id")


def read_statistics(spark: SparkSession, path: str) -> DataFrame:
    """Statistics per trade hour, exchange and side over all runs."""
    def total(value: str) -> Column:
        exact = F.count(F.when((F.col(f"{value}_count") > 0) & F.col(f"{value}_exact").isNull(), 1)) == 0
        return F.coalesce(F.when(exact, F.try_sum(f"{value}_exact").cast("double")), F.sum(f"{value}_sum"))

    mean = lambda value: F.try_divide(total(value), F.sum(f"{value}_count"))
    parts = read_or_empty(spark, path, _PARTS).groupBy("date", "exchange", "type")
    return parts.agg(mean("price").alias("avg_price"), mean("amount").alias("avg_amount"), total("amount").alias("sum_amount")).select(*STATS_COLUMNS)
