"""Prices over time against plain Python over the same tables."""

import bisect
import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tests.support import assert_same_rows, spark_rows
from tradeflow import jobs
from tradeflow.operators import priced
from tradeflow.sinks import price_sketches

HOUR = timedelta(hours=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _place(t):
    _, trade_id, time, price, _ = t
    return time, trade_id is None, trade_id or 0, price


def _trades(spark, tables):
    read = lambda name: spark.read.parquet(os.path.join(tables, f"{name}_trades.parquet"))
    feeds = defaultdict(list)
    for row in priced.priced_trades(read("bitfinex"), read("poloniex")).collect():
        feeds[row.feed].append(tuple(row))
    return {feed: sorted(rows, key=_place) for feed, rows in feeds.items()}


def test_last_price_of_the_other_exchange(spark, tables):
    feeds, expected = _trades(spark, tables), []
    for feed, rows in feeds.items():
        other = next((r for f, r in feeds.items() if f != feed), [])
        times = [t[2] for t in other]
        for t in rows:
            at = bisect.bisect_right(times, t[2])
            expected.append((*t, *((other[at - 1][2], other[at - 1][3]) if at else (None, None))))
    found = jobs.other_exchange_price(spark, tables)
    assert_same_rows(spark_rows(found), expected, found.columns)


def test_last_price_over_silent_days_and_without_ids(spark):
    # Made-up trades: a replay, a missing id (last of its second), no price, no time, and days without trades.
    day, b_schema = 86400, "timestamp long, tid long, price string, amount string"
    b = spark.createDataFrame([(10, 7, "5", "1"), (10, 7, "5.0", "1"), (10, None, "4", None), (10, 9, "6", "1"), (11, 1, "x", "1"), (None, 2, "9", "1")], b_schema)
    p = spark.createDataFrame([("1", "1970-01-01 00:00:09", "1", "1"), ("2", "1970-01-01 00:00:10", "2", "1"), (None, "1970-01-06 00:00:00", "3", "1"), ("3", None, "8", "1")],
                              "globalTradeID string, date string, rate string, amount string")
    found = priced.other_exchange_price(b, p).selectExpr("feed", "trade_id", "unix_seconds(trade_time)", "int(price)", "unix_seconds(other_time)", "int(other_price)")
    assert_same_rows(spark_rows(found), [
        ("bitfinex", 7, 10, 5, 10, 2), ("bitfinex", None, 10, 4, 10, 2), ("bitfinex", 9, 10, 6, 10, 2),
        ("poloniex", 1, 9, 1, None, None), ("poloniex", 2, 10, 2, 10, 4), ("poloniex", None, 5 * day, 3, 10, 4)])


def test_last_prices_are_gathered_once_for_both_feeds(spark, data_root):
    found = jobs.other_exchange_price(spark, os.path.join(data_root, "sf0.001"))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 4  # two feeds, for their trades and for the last prices of each second
    assert plan.count("ReusedExchange") == 1


def test_every_hour_has_a_price(spark, tables):
    feeds, expected = _trades(spark, tables), []
    end = max(rows[-1][2] for rows in feeds.values())
    for feed, rows in feeds.items():
        hour, at = rows[0][2].replace(minute=0, second=0), 0
        while hour <= end:
            before = at
            while at < len(rows) and rows[at][2] < hour + HOUR:
                at += 1
            expected.append((feed, hour.strftime("%Y-%m-%d %H:%M:%S"), rows[at - 1][3], at - before))
            hour += HOUR
    found = jobs.hourly_price_series(spark, tables)
    assert_same_rows(spark_rows(found), expected, found.columns)


def test_bursts_end_with_a_pause(spark, tables):
    expected = []
    for feed, rows in _trades(spark, tables).items():
        bursts = []
        for t in rows:
            if not bursts or (t[2] - bursts[-1][-1][2]).total_seconds() > 60:
                bursts.append([])
            bursts[-1].append(t)
        for burst in bursts:
            prices, amounts = [t[3] for t in burst], [t[4] for t in burst if t[4] is not None]
            expected.append((feed, burst[0][2], burst[-1][2], len(burst), sum(amounts) if amounts else None, min(prices), max(prices)))
    found = jobs.trading_bursts(spark, tables)
    assert_same_rows(spark_rows(found), expected, found.columns)


def test_long_silence_and_midnight(spark):
    schema = "timestamp long, tid long, price string, amount string"
    midnight = int(datetime(2024, 1, 2).timestamp() - datetime(1970, 1, 1).timestamp())
    b = spark.createDataFrame([(midnight - 30, 1, "5", "1"), (midnight + 30, 2, "6", None), (midnight + 91, 3, "7", None), (midnight + 3600 * 2500, 4, "8", "1")], schema)
    p = spark.createDataFrame([(None,) * 4], "globalTradeID string, date string, rate string, amount string")
    bursts = priced.trading_bursts(b, p).orderBy("burst_start").collect()
    assert [(r.trades, r.volume) for r in bursts] == [(2, 1), (1, None), (1, 1)]
    series = priced.hourly_price_series(b, p, block=100).orderBy("hour").collect()
    assert len(series) == 2502 and [int(r.price) for r in series[:3]] == [5, 7, 7] and [r.trades for r in series[-2:]] == [0, 1]
    assert priced.hourly_price_series(b.limit(0), p).count() == priced.trading_bursts(b.limit(0), p).count() == priced.other_exchange_price(b.limit(0), p).count() == 0


def test_quantiles_are_within_one_percent_of_rank(spark, tables, scratch):
    archive = spark.read.parquet(os.path.join(tables, "trade_snapshots.parquet"))
    from tradeflow.functions.numeric import coerce_numeric
    from tradeflow.operators.archive import trade_day

    groups = defaultdict(list)
    for r in archive.drop("run_id").distinct().select("exchange", trade_day().alias("day"), coerce_numeric("price").alias("price")).collect():
        if r.day and r.price is not None:
            groups[r.exchange, r.day].append(float(r.price))
            groups[r.exchange, None].append(float(r.price))
    found = jobs.daily_price_quantiles(spark, tables, scratch).collect()
    assert {(r.exchange, r.day) for r in found} == set(groups) and len(found) == len(groups)
    for r in found:
        prices = sorted(groups[r.exchange, r.day])
        estimates = [r[name] for name in price_sketches.QUANTILES]
        assert r.prices == len(prices) and estimates == sorted(estimates)
        for value, q in zip(estimates, price_sketches.QUANTILES.values()):
            assert value in prices and bisect.bisect_left(prices, value) <= (q + 0.01) * len(prices) and bisect.bisect_right(prices, value) >= (q - 0.01) * len(prices)
