"""Mapping each feed's records onto the five-column trade table.

Trades are ``exchange, date, type, amount, price``, all text, exactly as
received. Deduplication compares that text exactly: case, spaces and number
spellings (``110.0`` versus ``110.00``) matter and NULLs equal each other.
Trade ids are dropped before deduplication, so distinct trades that share
second, side, amount and price count once; the volume of such trades is
undercounted by design.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from tradeflow.functions.time import epoch_to_date, epoch_to_timestamp, trade_time
from tradeflow.schemas import TRADE_COLUMNS

POLONIEX = "poloniex"


def bitfinex_trades(records: DataFrame, *carry: str) -> DataFrame:
    """Bitfinex records to trades: ``exchange`` as sent, ``date`` from epoch
    seconds as ``yyyy-MM-dd HH:mm:ss`` UTC, ``tid`` dropped. Columns named in
    ``carry`` are kept in front."""
    return records.select(
        *carry, "exchange", epoch_to_date("timestamp").alias("date"), "type", "amount", "price"
    )


def exchange_tag(date_col: str = "date"):
    """``'poloniex'`` where the record has a date, NULL otherwise. Dates are
    never parsed: any non-NULL text, even empty, counts as present."""
    return F.when(F.col(date_col).isNotNull(), F.lit(POLONIEX))


def tag_exchange(records: DataFrame) -> DataFrame:
    """Poloniex records with their exchange tag; no row is removed."""
    return records.select("globalTradeID", "date", exchange_tag().alias("exchange"))


def poloniex_trades(records: DataFrame, *carry: str) -> DataFrame:
    """Poloniex records to trades: tagged exchange, ``rate`` as ``price``;
    ids, ``total`` and ``orderNumber`` dropped. Columns named in ``carry``
    are kept in front."""
    return records.select(
        *carry, exchange_tag().alias("exchange"), "date", "type", "amount",
        F.col("rate").alias("price"),
    )


def distinct_trades(trades: DataFrame) -> DataFrame:
    """One row per distinct five-column trade row."""
    return trades.select(*TRADE_COLUMNS).distinct()


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """UNION ALL of trade tables; rows present in several feeds stay."""
    return reduce(lambda a, b: a.unionByName(b), (f.select(*TRADE_COLUMNS) for f in feeds))


def convert_feeds(bitfinex_records: DataFrame, poloniex_records: DataFrame) -> DataFrame:
    """The hourly conversion: map each feed, make it distinct on its own,
    and union the two distinct sets without a further distinct."""
    return union_feeds(
        distinct_trades(bitfinex_trades(bitfinex_records)),
        distinct_trades(poloniex_trades(poloniex_records)),
    )


def convert_feeds_tagged(bitfinex_records: DataFrame, poloniex_records: DataFrame) -> DataFrame:
    """As ``convert_feeds``, with a leading ``feed`` column naming the source."""
    return distinct_trades(bitfinex_trades(bitfinex_records)).select(
        F.lit("bitfinex").alias("feed"), *TRADE_COLUMNS
    ).unionByName(
        distinct_trades(poloniex_trades(poloniex_records)).select(
            F.lit(POLONIEX).alias("feed"), *TRADE_COLUMNS
        )
    )


def mapped_landing(
    bitfinex_records: DataFrame, poloniex_records: DataFrame, *extra: str, event_time: bool = False
) -> DataFrame:
    """Both feeds mapped to trades (no distinct) with a ``feed`` column and
    any ``extra`` landing columns (such as ``landed_at``) carried along.

    With ``event_time``, each row also gets its trade time as a TIMESTAMP:
    the ``date`` text read as UTC, which for Bitfinex is taken straight from
    the epoch seconds instead of formatting and re-parsing them.
    """
    b_time = [epoch_to_timestamp("timestamp").alias("event_time")] if event_time else []
    p_time = [trade_time("date").alias("event_time")] if event_time else []
    b = bitfinex_records.select(
        F.lit("bitfinex").alias("feed"), "exchange", epoch_to_date("timestamp").alias("date"),
        "type", "amount", "price", *extra, *b_time,
    )
    p = poloniex_records.select(
        F.lit(POLONIEX).alias("feed"), exchange_tag().alias("exchange"), "date", "type",
        "amount", F.col("rate").alias("price"), *extra, *p_time,
    )
    return b.unionByName(p)
