"""Prices over time: the other exchange's price at each trade, gapless hourly
series, and bursts of trading.

A feed has at most one last price a second, whatever it trades. Questions about
the time before are answered on such small rows, a day at a time, with one row a
day to carry answers over midnight; trades meet the answers by their second.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tradeflow.functions.numeric import coerce_numeric
from tradeflow.functions.time import TRADE_TIME_FORMAT, epoch_to_timestamp, trade_time

FEEDS = ("bitfinex", "poloniex")


def place() -> Column:
    """What orders a feed's trades: time, id (missing ones last) and price."""
    return F.struct("time", F.col("id").isNull(), "id", "price")


def priced(records: DataFrame, feed: str) -> DataFrame:
    """A feed's landing records as ``feed, id, time, price, amount``, with numbers
    read as decimals; those without a time or price are left out."""
    if feed == "bitfinex":
        trade_id, time, price = F.col("tid"), epoch_to_timestamp("timestamp"), "price"
    else:
        trade_id, time, price = F.col("globalTradeID").try_cast("bigint"), trade_time("date"), "rate"
    rows = records.select(F.lit(feed).alias("feed"), trade_id.alias("id"), time.alias("time"), coerce_numeric(price).alias("price"), coerce_numeric("amount").alias("amount"))
    return rows.where(F.col("time").isNotNull() & F.col("price").isNotNull())


def priced_trades(bitfinex: DataFrame, poloniex: DataFrame) -> DataFrame:
    """Both feeds' trades, each distinct (feed, id, time, price, amount) once, so
    that replays count once however they spell a price."""
    return priced(bitfinex, "bitfinex").unionByName(priced(poloniex, "poloniex")).distinct()


def _last_so_far(rows: DataFrame, values: Sequence[str], keys: list[str]) -> DataFrame:
    """``rows(day, time, ...)`` with each of ``values`` taken from the latest row, up
    to this one, that has any: within the day, else on the days before."""
    upto = Window.partitionBy(*keys, "day").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # one row per day
    days = rows.groupBy(*keys, "day").agg(*(F.max_by(v, F.when(F.col(v).isNotNull(), F.col("time"))).alias(v) for v in values))
    days = days.select(*keys, "day", *(F.last(v, ignorenulls=True).over(before).alias(f"{v}_carried") for v in values))
    found = rows.withColumns({v: F.last(v, ignorenulls=True).over(upto) for v in values}).join(days, [*keys, "day"], "left")
    return found.withColumns({v: F.coalesce(v, f"{v}_carried") for v in values}).drop(*(f"{v}_carried" for v in values))


def _last_price(feed: str) -> Column:
    """Time and price of the last of a group's trades that are ``feed``'s."""
    last = F.max(F.when(F.col("feed") == feed, place()))
    return F.when(last.isNotNull(), F.struct(last["time"].alias("time"), last["price"].alias("price"))).alias(feed)


def other_exchange_price(bitfinex: DataFrame, poloniex: DataFrame) -> DataFrame:
    """Each trade with the time and price of the other feed's last trade at or
    before its second; both are NULL if there is none yet."""
    trades = priced_trades(bitfinex, poloniex)
    seconds = trades.groupBy("time").agg(*map(_last_price, FEEDS)).withColumn("day", F.to_date("time"))
    met = trades.join(_last_so_far(seconds, FEEDS, []).select("time", *FEEDS), "time")
    other = F.when(F.col("feed") == FEEDS[0], F.col(FEEDS[1])).otherwise(F.col(FEEDS[0]))
    return met.select("feed", F.col("id").alias("trade_id"), F.col("time").alias("trade_time"), "price", "amount",
                      other["time"].alias("other_time"), other["price"].alias("other_price"))


def hourly_price_series(bitfinex: DataFrame, poloniex: DataFrame, block: int = 1000) -> DataFrame:
    """The last price and number of trades of every hour, per feed, from its own
    first trade to the latest trade of either. Hours without trades repeat the
    price before and have 0 trades."""
    hour = F.floor(F.unix_seconds("time") / 3600)
    hours = priced_trades(bitfinex, poloniex).groupBy("feed", hour.alias("at")).agg(F.max_by("price", place()).alias("price"), F.count("*").alias("trades"))
    end = hours.agg((F.max("at") + 1).alias("end"))  # a single row
    following = F.lead("at").over(Window.partitionBy("feed").orderBy("at"))  # one row per hour with trades
    spans = hours.withColumn("next", following).join(F.broadcast(end)).withColumn("hours", F.coalesce("next", "end") - F.col("at"))
    # A long silence is filled block by block, so no row holds all of its hours.
    blocks = spans.withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("hours") - 1, F.lit(block).cast("long"))))
    filled = blocks.withColumn("after", F.explode(F.sequence("first", F.least(F.col("hours"), F.col("first") + block) - 1)))
    start = F.timestamp_seconds((F.col("at") + F.col("after")) * 3600)
    return filled.select("feed", F.date_format(start, TRADE_TIME_FORMAT).alias("hour"), "price", F.when(F.col("after") == 0, F.col("trades")).otherwise(0).alias("trades"))


def burst_measures() -> list[Column]:
    return [F.max("time").alias("burst_end"), F.sum("trades").alias("trades"), F.try_sum("volume").cast("decimal(38,8)").alias("volume"),
            F.min("low").alias("low"), F.max("high").alias("high")]


def trading_bursts(bitfinex: DataFrame, poloniex: DataFrame, pause_seconds: int = 60) -> DataFrame:
    """Stretches in which a feed trades without a pause of more than
    ``pause_seconds``: their first and last trade time, number of trades, volume,
    and lowest and highest price."""
    seconds = priced_trades(bitfinex, poloniex).groupBy("feed", "time").agg(
        F.count("*").alias("trades"), F.try_sum("amount").alias("volume"), F.min("price").alias("low"), F.max("price").alias("high")
    ).withColumn("day", F.to_date("time"))
    days = seconds.groupBy("feed", "day").agg(F.max("time").alias("end"))
    days = days.select("feed", "day", F.lag("end").over(Window.partitionBy("feed").orderBy("day")).alias("day_before"))
    in_day = F.lag("time").over(Window.partitionBy("feed", "day").orderBy("time"))
    before = F.coalesce("in_day", "day_before")
    starts = before.isNull() | (F.unix_seconds("time") - F.unix_seconds(before) > pause_seconds)
    marked = seconds.withColumn("in_day", in_day).join(days, ["feed", "day"]).withColumn("burst_start", F.when(starts, F.col("time")))
    return _last_so_far(marked, ["burst_start"], ["feed"]).groupBy("feed", "burst_start").agg(*burst_measures()).select(
        "feed", "burst_start", "burst_end", "trades", "volume", "low", "high")
