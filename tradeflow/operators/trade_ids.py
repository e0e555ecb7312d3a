"""Deduplication by the exchange's trade id, and what id-less
deduplication costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tradeflow.functions.numeric import coerce_numeric
from tradeflow.operators.normalize import exchange_tag
from tradeflow.functions.time import epoch_to_date
from tradeflow.schemas import TRADE_COLUMNS


def _keyed(bitfinex: DataFrame, poloniex: DataFrame) -> DataFrame:
    b = bitfinex.select(
        F.lit("bitfinex").alias("feed"), F.col("tid").cast("string").alias("trade_id"),
        "landed_at", "object_name", "exchange", epoch_to_date("timestamp").alias("date"),
        "type", "amount", "price",
    )
    p = poloniex.select(
        F.lit("poloniex").alias("feed"), F.col("globalTradeID").alias("trade_id"),
        "landed_at", "object_name", exchange_tag().alias("exchange"), "date",
        "type", "amount", F.col("rate").alias("price"),
    )
    return b.unionByName(p).where(F.col("trade_id").isNotNull())


def trade_id_distinct(bitfinex: DataFrame, poloniex: DataFrame) -> DataFrame:
    """One row per (feed, trade id): the record landed first (earliest
    ``landed_at``, then smallest object name, then smallest price text with
    NULL last), mapped to the five trade columns. Records without an id are
    left out.

    The pick is a ``min`` over an ordered struct, an aggregate with a
    map-side combine, so a trade id repeated by many polls is reduced before
    the shuffle; remaining ties are broken by the other columns.
    """
    pick = F.min(F.struct(
        F.col("landed_at"), F.col("object_name"), F.col("price").isNull().alias("price_null"),
        *[F.col(c) for c in ("price", "exchange", "date", "type", "amount")],
    )).alias("first")
    return (
        _keyed(bitfinex, poloniex)
        .groupBy("feed", "trade_id").agg(pick)
        .select("feed", "trade_id", *[F.col("first")[c].alias(c) for c in TRADE_COLUMNS])
    )


def id_collapse_report(by_id: DataFrame, by_row: DataFrame) -> DataFrame:
    """Per feed: trades and volume counted by trade id versus by id-less
    distinct rows. Both inputs carry ``feed`` and ``amount``."""
    amount = coerce_numeric("amount")
    ids = by_id.groupBy("feed").agg(F.count(F.lit(1)).alias("ids"), F.try_sum(amount).alias("volume_by_id"))
    rows = by_row.groupBy("feed").agg(F.count(F.lit(1)).alias("rows"), F.try_sum(amount).alias("volume_by_row"))
    return ids.join(rows, "feed", "full").select(
        "feed", F.coalesce("ids", F.lit(0)).alias("ids"), F.coalesce("rows", F.lit(0)).alias("rows"),
        "volume_by_id", "volume_by_row",
    )
