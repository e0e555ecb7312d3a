"""Price and volume statistics per exchange and side.

Measures are plain means of price and amount and the sum of amount, over the
values that read as decimals (see ``coerce_numeric``); malformed and NULL
text is skipped, and a measure with nothing to count is NULL. Values are
accumulated as exact ``DECIMAL(38,8)`` sums and divided once at the end, so
results do not depend on row order or partitioning. NULL exchange or side
forms its own group. Every aggregation here is partial/final: the shuffle
after the map-side combine carries one row per group and partition.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, functions as F

from tradeflow.functions.numeric import coerce_numeric
from tradeflow.functions.time import run_hour_stamp, run_id_hour, trade_time, utc_clock, utc_literal
from tradeflow.operators.normalize import distinct_trades
from tradeflow.schemas import STATS_COLUMNS


def total(value: Column) -> Column:
    """Sum as a DOUBLE: of the exact decimal sum, or of doubles once that has
    more than 30 integer digits. NULL only when nothing counts."""
    return F.coalesce(F.try_sum(value).cast("double"), F.sum(value.cast("double")))


def mean(value: Column) -> Column:
    """Sum over the count, as a DOUBLE; NULL when empty."""
    return F.try_divide(total(value), F.count(value))


def stat_measures() -> list[Column]:
    price, amount = coerce_numeric("price"), coerce_numeric("amount")
    return [
        mean(price).alias("avg_price"),
        mean(amount).alias("avg_amount"),
        total(amount).alias("sum_amount"),
    ]


def with_event_time(trades: DataFrame) -> DataFrame:
    """Trades with ``event_time``, the ``date`` text read as UTC; rows whose
    date is NULL or of any other form than ``yyyy-MM-dd HH:mm:ss`` are left
    out."""
    return trades.withColumn("event_time", trade_time("date")).where(F.col("event_time").isNotNull())


def _hour_of_date() -> Column:
    # For dates validated by trade_time the hour start is a prefix of the text.
    return F.concat(F.substring("date", 1, 13), F.lit(":00:00"))


def _day_of_date() -> Column:
    return F.concat(F.substring("date", 1, 10), F.lit(" 00:00:00"))


def trade_statistics(trades: DataFrame, run_ts: datetime) -> DataFrame:
    """Statistics per (exchange, type) of the rows as given, labelled with
    the run's hour (not the trades' time). No rows give no rows."""
    return (
        trades.groupBy("exchange", "type")
        .agg(*stat_measures())
        .select("exchange", run_hour_stamp(run_ts).alias("date"), "type",
                "avg_price", "avg_amount", "sum_amount")
    )


def _by_period(trades: DataFrame, period: Column) -> DataFrame:
    return (
        with_event_time(trades)
        .groupBy(period.alias("date"), "exchange", "type")
        .agg(*stat_measures())
        .select(*STATS_COLUMNS)
    )


def hourly_statistics(trades: DataFrame) -> DataFrame:
    """Statistics per trade hour, exchange and type over the rows as given;
    ``date`` is the hour's start. Each trade counts in the hour it happened."""
    return _by_period(trades, _hour_of_date())


def daily_statistics(trades: DataFrame) -> DataFrame:
    """Statistics per UTC trade day, exchange and type; ``date`` is
    ``yyyy-MM-dd 00:00:00``. Computed from trades, never from hourly means."""
    return _by_period(trades, _day_of_date())


def archive_statistics(archive: DataFrame, period: str = "hour") -> DataFrame:
    """Hourly or daily statistics over an archive, with a trade archived by
    several runs counted once (distinct on the five columns first)."""
    trades = distinct_trades(archive)
    return hourly_statistics(trades) if period == "hour" else daily_statistics(trades)


def period_statistics(trades: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Statistics per (exchange, type) over distinct trades with
    ``start <= event_time < end``; ``date`` is ``start``.

    Both clocks are UTC unless they carry a zone. A plain text range on
    ``date``, in whole seconds and so no narrower, is added first: it reaches
    the Parquet scan as a pushed filter.
    """
    lo, hi = (utc_clock(t).strftime("%Y-%m-%d %H:%M:%S") for t in (start, end))
    pruned = trades.where((F.col("date") >= lo) & (F.col("date") <= hi))
    ranged = with_event_time(distinct_trades(pruned)).where(
        (F.col("event_time") >= utc_literal(start)) & (F.col("event_time") < utc_literal(end))
    )
    return (
        ranged.groupBy("exchange", "type")
        .agg(*stat_measures())
        .select("exchange", F.lit(lo).alias("date"), "type",
                "avg_price", "avg_amount", "sum_amount")
    )


def restate_run_statistics(archive: DataFrame) -> DataFrame:
    """What each archived run should have published: statistics per
    (run_id, exchange, type) of that run's rows as archived, labelled with
    the run's hour taken from its id."""
    return (
        archive.groupBy("run_id", "exchange", "type")
        .agg(*stat_measures())
        .select("run_id", "exchange", run_id_hour("run_id").alias("date"), "type",
                "avg_price", "avg_amount", "sum_amount")
    )


def exchange_spread_hourly(trades: DataFrame) -> DataFrame:
    """Per trade hour, each exchange's mean price (both sides) and the
    difference; hours where either mean is missing are left out.

    The difference is taken between exact fractions and divided once, so
    means that are close lose no digits."""
    price = coerce_numeric("price")
    names = ("bitfinex", "poloniex")
    of = {name: F.when(F.col("exchange") == name, price) for name in names}
    wide = {f"{n}_{k}": c for n in names for k, c in (
        ("sum", F.try_sum(of[n]).try_cast("decimal(27,8)")), ("count", F.count(of[n]).cast("decimal(10,0)")))}
    crossed = (F.col("bitfinex_sum") * F.col("poloniex_count")).try_cast("decimal(37,8)") - (
        F.col("poloniex_sum") * F.col("bitfinex_count")).try_cast("decimal(37,8)")
    exact = crossed.cast("double") / (F.col("bitfinex_count") * F.col("poloniex_count")).cast("double")

    return (
        with_event_time(trades)
        .groupBy(_hour_of_date().alias("hour"))
        .agg(*(mean(of[n]).alias(f"{n}_avg") for n in names), *(c.alias(n) for n, c in wide.items()))
        .where(F.col("bitfinex_avg").isNotNull() & F.col("poloniex_avg").isNotNull())
        .select("hour", "bitfinex_avg", "poloniex_avg",
                F.coalesce(exact, F.col("bitfinex_avg") - F.col("poloniex_avg")).alias("spread"))
    )


def hourly_price_range(trades: DataFrame) -> DataFrame:
    """Lowest and highest price and the row count per trade hour, exchange
    and type."""
    price = coerce_numeric("price")
    return (
        with_event_time(trades)
        .groupBy(_hour_of_date().alias("date"), "exchange", "type")
        .agg(F.min(price).alias("min_price"), F.max(price).alias("max_price"),
             F.count(F.lit(1)).alias("trades"))
    )


def approx_distinct_trades_hourly(trades: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct trade rows per exchange and trade hour.

    Each group keeps a DataSketches HLL sketch (``2^lg_config_k`` buckets,
    about 0.8% standard error at the default, so 5% is six deviations). A
    sketch holds exact hash coupons while the group is small, so small groups
    are counted exactly. Sketches are merged map-side and shuffled instead
    of rows. NULLs count as a value.
    """
    null_safe = [F.coalesce(F.col(c), F.lit("\u0000")) for c in
                 ("exchange", "date", "type", "amount", "price")]
    row_key = F.concat_ws("\u0001", *null_safe)
    return (
        with_event_time(trades)
        .groupBy("exchange", _hour_of_date().alias("hour"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(row_key, lg_config_k)).cast("double")
             .alias("distinct_trades"))
    )


def hourly_vwap(trades: DataFrame) -> DataFrame:
    """Volume-weighted average price per trade hour and exchange (both
    sides), beside the plain mean the statistics jobs publish.

    Rows count when price and amount both read as decimals. Products of values
    with at most 10 integer digits are exact ``DECIMAL(37,16)`` values, summed
    exactly; those of longer ones are added as doubles. ``vwap`` is
    NULL when the counted volume is zero; ``avg_price`` is the plain mean of
    all counted prices.
    """
    price, amount = coerce_numeric("price"), coerce_numeric("amount")
    p18, a18 = price.try_cast("decimal(18,8)"), amount.try_cast("decimal(18,8)")
    both = price.isNotNull() & amount.isNotNull()
    short = p18.isNotNull() & a18.isNotNull()
    long = F.sum(F.when(both & ~short, price.cast("double") * amount.cast("double")))
    exact = total(F.when(short, p18 * a18))
    return (
        with_event_time(trades)
        .groupBy(_hour_of_date().alias("hour"), "exchange")
        .agg((F.coalesce(exact, F.lit(0.0)) + F.coalesce(long, F.lit(0.0))).alias("notional"),
             total(F.when(both, amount)).alias("volume"), F.count(F.when(both, amount)).alias("trades"), mean(price).alias("avg_price"))
        .select("hour", "exchange",
                F.try_divide("notional", "volume").alias("vwap"),
                "avg_price", "volume", "trades")
    )


def side_volume_hourly(trades: DataFrame) -> DataFrame:
    """Buy and sell volume per trade hour and exchange, and the imbalance
    ``(buy - sell) / (buy + sell)``. Sides are matched exactly (``buy``,
    ``sell``); other spellings count in neither. A volume too large for
    ``DECIMAL(38,8)`` is NULL, never 0."""
    amount = coerce_numeric("amount")

    def side(name: str) -> Column:
        of = F.when(F.col("type") == name, amount)
        return F.when(F.count(of) == 0, F.lit(0).cast("decimal(38,8)")).otherwise(F.try_sum(of))

    # Narrowed by one digit first, the difference and the sum keep all 8
    # decimals (decimal(38,8) on both sides would lose one); both are exact.
    buy, sell = F.col("buy_volume").try_cast("decimal(37,8)"), F.col("sell_volume").try_cast("decimal(37,8)")
    total = (buy + sell).cast("double")
    return (
        with_event_time(trades)
        .groupBy(_hour_of_date().alias("hour"), "exchange")
        .agg(side("buy").alias("buy_volume"), side("sell").alias("sell_volume"))
        .select("hour", "exchange", "buy_volume", "sell_volume",
                F.when(total != 0, (buy - sell).cast("double") / total).alias("imbalance"))
    )
