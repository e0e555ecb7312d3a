"""Jobs whose result has no reference SQL, checked against exact counts,
round trips through Spark's own JSON file reader, or plain Python."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests import brute_json as bj
from tests.support import assert_same_rows, spark_rows
from tradeflow import jobs
from tradeflow.operators import normalize
from tradeflow.sources.http import fetch_payloads

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_five_percent(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    approx = {(r.exchange, r.hour): r.distinct_trades for r in jobs.approx_distinct_trades_hourly(spark, tables).collect()}
    b = spark.read.parquet(os.path.join(tables, "bitfinex_trades.parquet"))
    p = spark.read.parquet(os.path.join(tables, "poloniex_trades.parquet"))
    mapped = normalize.union_feeds(normalize.bitfinex_trades(b), normalize.poloniex_trades(p))
    mapped = mapped.withColumn("t", F.try_to_timestamp("date", F.lit("yyyy-MM-dd HH:mm:ss"))).where("t IS NOT NULL")
    exact = (mapped.groupBy("exchange", F.date_format(F.date_trunc("hour", "t"), "yyyy-MM-dd HH:mm:ss").alias("hour"))
             .agg(F.count_distinct(F.struct("exchange", "date", "type", "amount", "price")).alias("n")).collect())
    assert len(exact) == len(approx)
    for r in exact:
        est = approx[(r.exchange, r.hour)]
        assert abs(est - r.n) <= 0.05 * r.n, (r, est)


@pytest.mark.parametrize("folder", FOLDERS)
def test_malformed_quarantine(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    payloads = spark.read.parquet(os.path.join(tables, "raw_payloads.parquet")).collect()
    expected = [(r.payload_id, r.feed, r.status, r.body) for r in payloads
                if r.body is not None and bj.kind(r.body) == "not_json"]
    got = jobs.scan_malformed_quarantine(spark, tables)
    assert got.columns == ["payload_id", "feed", "status", "body"]
    assert_same_rows(spark_rows(got), expected)


def test_stream_ledger_append_rows(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    got = jobs.stream_ledger_append(spark, tables)
    expected = jobs.typed_ledger(spark, tables).limit(0)
    assert got.columns == expected.columns
    assert got.count() == jobs.union_feeds(spark, tables).count()


def test_fetch_turns_every_request_into_a_row(spark, scratch):
    good = os.path.join(scratch, "reply.json")
    with open(good, "w") as fh:
        fh.write('[{"tid":1}]')
    requests = spark.createDataFrame(
        [("a", f"file://{good}"), ("b", f"file://{scratch}/missing.json"), ("c", "not a url")], "feed string, url string"
    )
    rows = {r.feed: r for r in fetch_payloads(requests, timeout=2.0).collect()}
    assert rows["a"].body == '[{"tid":1}]' and rows["a"].error is None
    assert rows["b"].body is None and rows["b"].error
    assert rows["c"].body is None and rows["c"].status is None and rows["c"].error


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_period_statistics_for_another_range(spark, data_root, folder):
    from datetime import datetime

    from tests.support import duck
    from tradeflow.reference_sql import _MEASURES, _ts

    tables = os.path.join(data_root, folder)
    start, end = datetime(2023, 12, 5, 6), datetime(2023, 12, 9, 18, 30)
    got = jobs.period_statistics(spark, tables, start, end)
    sql = f"""WITH d AS (SELECT DISTINCT exchange, date, type, amount, price FROM trade_snapshots)
    SELECT exchange, '2023-12-05 06:00:00' AS date, type, {_MEASURES} FROM d
    WHERE {_ts('date')} >= TIMESTAMP '2023-12-05 06:00:00' AND {_ts('date')} < TIMESTAMP '2023-12-09 18:30:00'
    GROUP BY exchange, type"""
    assert_same_rows(spark_rows(got), duck(tables).execute(sql).fetchall(), got.columns, exact=True)
