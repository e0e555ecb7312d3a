"""Where polling may have missed trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tradeflow.functions.json import is_valid_json, json_integer, parse_records
from tradeflow.functions.time import epoch_to_date
from tradeflow.operators.archive import well_formed_date
from tradeflow.schemas import FEED_RECORDS, INTEGER_FIELDS
from tradeflow.session import shared_root

_TRADE_ID = {"bitfinex": lambda r: json_integer(r["tid"]).cast("string"), "poloniex": lambda r: r["globalTradeID"]}
_DATE = {"bitfinex": lambda r: epoch_to_date(json_integer(r["timestamp"])), "poloniex": lambda r: well_formed_date(r["date"])}


def response_trades(payloads: DataFrame, feed: str) -> DataFrame:
    """One row per response of a feed that names at least one trade: its
    distinct trade ``ids`` and its earliest and latest trade date. No record
    leaves the row of its response, so nothing is shuffled."""
    records = parse_records("body", FEED_RECORDS[feed].fieldNames(), INTEGER_FIELDS[feed])
    known = lambda of: F.filter(F.transform("records", of), lambda v: v.isNotNull())
    return (
        payloads.where((F.col("feed") == feed) & is_valid_json("body"))
        .select("feed", "payload_id", "fetched_at", records.alias("records"))
        .select("feed", "payload_id", "fetched_at", F.array_distinct(known(_TRADE_ID[feed])).alias("ids"), known(_DATE[feed]).alias("dates"))
        .where(F.size("ids") > 0)
        .select("feed", "payload_id", "fetched_at", "ids", F.array_min("dates").alias("first"), F.array_max("dates").alias("last"))
    )


def missed_trades(payloads: DataFrame) -> DataFrame:
    """Successive responses of a feed that share no trade id: trades between
    them may be lost, as when a busy minute exceeds the response limit.

    Responses without a trade id are passed over; ids are compared as text,
    and missing ones match nothing. Neighbours are found within each day of a
    feed; a day's first response meets the last one of the feed's previous day.
    """
    shared_root(payloads.sparkSession)
    # Bodies are parsed once; only ids and dates are kept.
    found = response_trades(payloads, "bitfinex").unionByName(response_trades(payloads, "poloniex"))
    found = found.withColumn("day", F.to_date("fetched_at")).checkpoint()
    order = [F.col("fetched_at"), F.col("payload_id")]
    response: Column = F.struct("payload_id", "ids", "last")
    days = found.groupBy("feed", "day").agg(F.max_by(response, F.struct(*order)).alias("end"))
    days = days.select("feed", "day", F.lag("end").over(Window.partitionBy("feed").orderBy("day")).alias("day_before"))
    within = F.lag(response).over(Window.partitionBy("feed", "day").orderBy(*order))
    pairs = found.withColumn("within", within).join(days, ["feed", "day"]).withColumn("before", F.coalesce("within", "day_before"))
    return pairs.where(~F.arrays_overlap("before.ids", "ids")).select(
        "feed", F.col("before.payload_id").alias("payload_before"), F.col("payload_id").alias("payload_after"),
        F.col("before.last").alias("last_trade_before"), F.col("first").alias("first_trade_after"),
    )
