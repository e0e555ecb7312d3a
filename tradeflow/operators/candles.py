"""One-minute price candles of landed trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tradeflow.functions.time import TRADE_TIME_FORMAT
from tradeflow.operators.priced import place, priced_trades


def minute_candles(bitfinex: DataFrame, poloniex: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and trade count per feed and minute.

    A trade is a distinct (feed, id, time, price, amount), compared as numbers,
    so replays count once however they spell a price. Trades are ordered by
    time, id (missing ones last) and price. Those without a time or a price are
    left out; a minute without amounts has a NULL volume.

    Replays are combined before and after the first shuffle, which spreads rows
    over all five columns; a busy minute then takes one row per task.
    """
    trades = priced_trades(bitfinex, poloniex)
    return (
        trades.groupBy("feed", F.date_trunc("minute", "time").alias("minute"))
        .agg(F.min_by("price", place()).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
             F.max_by("price", place()).alias("close"), F.try_sum("amount").cast("decimal(38,8)").alias("volume"),
             F.count(F.lit(1)).alias("trades"))
        .withColumn("minute", F.date_format("minute", TRADE_TIME_FORMAT))
    )
