"""Reports over the landing areas: repeated uploads, poll overlap, outages,
late arrivals and the objects a run consumed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window, functions as F

from tradeflow.functions.time import epoch_to_timestamp, hour_label, trade_time, utc_literal
from tradeflow.schemas import TRADE_COLUMNS


def _with_feed(df: DataFrame, feed: str) -> DataFrame:
    return df.select(F.lit(feed).alias("feed"), *df.columns)


def duplicate_objects(landing: DataFrame, feed: str) -> DataFrame:
    """Objects of one landing table holding whole-row repeats: rows versus
    distinct rows over all columns, per object."""
    per_row = landing.groupBy(*landing.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("object_name")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") > F.col("distinct_rows"))
        .select(F.lit(feed).alias("feed"), "object_name", "rows", "distinct_rows")
    )


def replay_overlap_by_hour(mapped: DataFrame) -> DataFrame:
    """Per feed and landing hour: records landed, distinct mapped trade rows
    among them, and the difference. ``mapped`` comes from
    ``normalize.mapped_landing(..., 'landed_at')``."""
    per_row = (
        mapped.groupBy("feed", hour_label("landed_at").alias("hour"), *TRADE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_row.groupBy("feed", "hour")
        .agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("replayed", F.col("records") - F.col("distinct_rows"))
    )


POLL_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def poll_time(object_name: str = "object_name"):
    """An object's poll time: its name without ``.json``, read as an ISO
    time with microseconds in UTC; NULL when it does not parse."""
    stem = F.regexp_replace(F.col(object_name), r"\.json$", "")
    return F.try_to_timestamp(stem, F.lit(POLL_TIME_FORMAT))


def poll_gaps(polls: DataFrame, max_gap_seconds: float = 120.0) -> DataFrame:
    """Stretches longer than ``max_gap_seconds`` between consecutive distinct
    poll times of a feed. ``polls`` holds ``feed, poll_time``.

    Consecutive pairs are found per (feed, day), which bounds every window
    partition by a day of polls; each day's first poll is then paired with
    the last poll of the feed's previous day that has polls, from a per-day
    summary of one row per day.
    """
    times = polls.where(F.col("poll_time").isNotNull()).select(
        "feed", "poll_time", F.to_date("poll_time").alias("day")
    ).distinct()
    in_day = Window.partitionBy("feed", "day").orderBy("poll_time")
    within = times.select(
        "feed", F.lag("poll_time").over(in_day).alias("gap_start"),
        F.col("poll_time").alias("gap_end"),
    ).where(F.col("gap_start").isNotNull())
    days = times.groupBy("feed", "day").agg(
        F.min("poll_time").alias("first"), F.max("poll_time").alias("last")
    )
    across = days.select(
        "feed", F.lag("last").over(Window.partitionBy("feed").orderBy("day")).alias("gap_start"),
        F.col("first").alias("gap_end"),
    ).where(F.col("gap_start").isNotNull())
    seconds = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(1_000_000.0)
    return (
        within.unionByName(across)
        .select("feed", "gap_start", "gap_end", seconds.alias("gap_seconds"))
        .where(F.col("gap_seconds") > max_gap_seconds)
    )


def landing_poll_times(bitfinex: DataFrame, poloniex: DataFrame) -> DataFrame:
    return _with_feed(bitfinex.select(poll_time().alias("poll_time")), "bitfinex").unionByName(
        _with_feed(poloniex.select(poll_time().alias("poll_time")), "poloniex")
    )


def late_arrival_report(bitfinex: DataFrame, poloniex: DataFrame, late_seconds: float = 600.0) -> DataFrame:
    """Per feed and trade hour: landed rows (repeats included), rows landed
    more than ``late_seconds`` after the trade, and the largest delay."""
    events = _with_feed(
        bitfinex.select(epoch_to_timestamp("timestamp").alias("event_time"), "landed_at"), "bitfinex"
    ).unionByName(
        _with_feed(poloniex.select(trade_time("date").alias("event_time"), "landed_at"), "poloniex")
    ).where(F.col("event_time").isNotNull())
    lag = (F.unix_micros("landed_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (
        events.select("feed", hour_label("event_time").alias("hour"), lag.alias("lag"))
        .groupBy("feed", "hour")
        .agg(F.count(F.lit(1)).alias("rows"),
             F.count(F.when(F.col("lag") > late_seconds, True)).alias("late_rows"),
             F.max("lag").alias("max_lag_seconds"))
    )


def consumed_objects(bitfinex: DataFrame, poloniex: DataFrame, listed_at: datetime) -> DataFrame:
    """Objects a run listed at ``listed_at`` has read, with their row counts.

    Only objects landed at or before the listing appear; later arrivals are
    never candidates for removal.
    """
    def listed(df: DataFrame, feed: str) -> DataFrame:
        return (
            df.where(F.col("landed_at") <= utc_literal(listed_at))
            .groupBy("object_name").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(feed).alias("feed"), "object_name", "rows")
        )

    return listed(bitfinex, "bitfinex").unionByName(listed(poloniex, "poloniex"))
