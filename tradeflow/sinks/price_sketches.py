"""Price quantiles from stored daily sketches, which combine without the trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tradeflow.functions.numeric import coerce_numeric
from tradeflow.operators.archive import trade_day
from tradeflow.operators.normalize import distinct_trades
from tradeflow.sinks.snapshot import read_or_empty, write_partitioned

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# Items a sketch keeps at its top level. The rank error shrinks in proportion: it
# is 1.65 % for 200 and 0.3 % for this many.
SKETCH_SIZE = 1200


def write_sketches(archive: DataFrame, path: str) -> None:
    """Store a KLL sketch of the prices of each exchange and trade day, replacing
    the days that ``archive`` has. A trade archived by several runs counts once."""
    prices = distinct_trades(archive).select("exchange", trade_day().alias("day"), coerce_numeric("price").cast("double").alias("price"))
    prices = prices.where(F.col("day").isNotNull() & F.col("price").isNotNull())
    sketches = prices.groupBy("exchange", "day").agg(F.kll_sketch_agg_double("price", F.lit(SKETCH_SIZE)).alias("sketch"))
    write_partitioned(sketches, path, "day")


def read_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """``exchange, day, prices`` and the estimated quantiles: a row for each day and
    one, with a NULL day, for all days, from the stored sketches alone."""
    stored = read_or_empty(spark, path, "exchange string, sketch binary, day string")
    whole = stored.groupBy("exchange").agg(F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")).withColumn("day", F.lit(None).cast("string"))
    quantile = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
    columns: list[Column] = [quantile(q).alias(name) for name, q in QUANTILES.items()]
    return stored.unionByName(whole).select("exchange", "day", F.kll_sketch_get_n_double("sketch").alias("prices"), *columns)
