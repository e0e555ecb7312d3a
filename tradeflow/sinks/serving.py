"""The hourly statistics serving table, kept correct by upserts.

The table's folder holds ``trades``, the distinct trades merged so far, and
``statistics``, both as Parquet partitioned by trade ``day``. Statistics are
always recomputed from trades, never by averaging means. A merge adds files with
the new trades to the days they fall on and replaces the statistics of just those
days; other days are neither read nor written, and no trade that is stored is ever
rewritten. Merging the same rows again gives the same table, which also mends a
merge that broke off half-way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tradeflow.operators.stats import hourly_statistics, with_event_time
from tradeflow.schemas import STATS_COLUMNS, TRADE_COLUMNS
from tradeflow.session import shared_root
from tradeflow.sinks.snapshot import append_partitioned, read_or_empty, write_partitioned

_TRADES = "exchange string, date string, type string, amount string, price string, day string"
_STATISTICS = "exchange string, date string, type string, avg_price double, avg_amount double, sum_amount double, day string"


def _with_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("day", F.substring("date", 1, 10))


def _dated(trades: DataFrame) -> DataFrame:
    """Distinct trades that have a day; others are in no hour's statistics."""
    return _with_day(with_event_time(trades.select(*TRADE_COLUMNS)).drop("event_time")).distinct()


def create_serving_table(trades: DataFrame, path: str) -> None:
    """Build the table from a trade base (such as the whole archive)."""
    write_partitioned(_dated(trades), f"{path}/trades", "day")
    merged = read_or_empty(trades.sparkSession, f"{path}/trades", _TRADES)
    write_partitioned(_with_day(hourly_statistics(merged.drop("day"))), f"{path}/statistics", "day")


def merge_trades(new_rows: DataFrame, path: str) -> None:
    """Upsert the hours touched by ``new_rows``: their keys are recomputed in
    place and new keys inserted."""
    spark = new_rows.sparkSession
    shared_root(spark)
    new = _dated(new_rows).checkpoint()
    days = [r.day for r in new.select("day").distinct().collect()]  # calendar days: few, whatever the input
    if not days:
        return
    in_days = read_or_empty(spark, f"{path}/trades", _TRADES).where(F.col("day").isin(days))
    same = [new[c].eqNullSafe(in_days[c]) for c in [*TRADE_COLUMNS, "day"]]
    append_partitioned(new.join(in_days, same, "left_anti"), f"{path}/trades", "day")
    merged = read_or_empty(spark, f"{path}/trades", _TRADES).where(F.col("day").isin(days))
    write_partitioned(_with_day(hourly_statistics(merged.drop("day"))), f"{path}/statistics", "day")


def read_serving_table(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, f"{path}/statistics", _STATISTICS).select(*STATS_COLUMNS)
