"""Snapshots, JDBC tables and the hourly serving table."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, spark_rows
from tradeflow.operators import stats
from tradeflow.operators.normalize import distinct_trades
from tradeflow.plans import batch
from tradeflow.sinks import serving
from tradeflow.sinks.snapshot import read_archive, write_runs, write_snapshot

RUN_TS = datetime(2024, 1, 1, 12, 34, 56)


def _trades(spark, rows):
    return spark.createDataFrame(rows, "exchange string, date string, type string, amount string, price string")


def test_snapshot_replaces_only_its_run(spark, scratch):
    archive = os.path.join(scratch, "archive")
    a = _trades(spark, [("bitfinex", "2024-01-01 10:00:00", "buy", "1.0", "100.0")])
    b = _trades(spark, [("poloniex", "2024-01-01 10:00:30", "sell", "2.0", "110.00")])
    write_snapshot(a, archive, "20240101T100000")
    write_snapshot(b, archive, "20240101T110000")
    write_snapshot(b, archive, "20240101T110000")
    got = spark_rows(read_archive(spark, archive).select("run_id", "exchange"))
    assert sorted(got) == [("20240101T100000", "bitfinex"), ("20240101T110000", "poloniex")]
    write_snapshot(b, archive, "20240101T100000")
    got = spark_rows(read_archive(spark, archive).select("run_id", "exchange"))
    assert sorted(got) == [("20240101T100000", "poloniex"), ("20240101T110000", "poloniex")]
    files = [f for d, _, fs in os.walk(archive) for f in fs if f.endswith(".parquet")]
    assert all(".snappy." in f for f in files)


def test_serving_merge_is_idempotent(spark, data_root, scratch):
    archive = spark.read.parquet(os.path.join(data_root, "sf0.001", "trade_snapshots.parquet"))
    landed = _trades(spark, [
        ("bitfinex", "2023-12-01 00:05:02", "buy", "0.5", "37000.0"),
        ("bitfinex", "2024-02-01 00:00:00", "sell", "1.0", "40000.0"),
        ("poloniex", "bad date", "sell", "1.0", "1.0"),
    ])
    path = os.path.join(scratch, "serving")
    serving.create_serving_table(archive, path)
    serving.merge_trades(landed, path)
    once = spark_rows(serving.read_serving_table(spark, path))
    serving.merge_trades(landed, path)
    twice = spark_rows(serving.read_serving_table(spark, path))
    assert_same_rows(twice, once)
    direct = stats.hourly_statistics(distinct_trades(archive.drop("run_id").unionByName(landed)))
    assert_same_rows(once, spark_rows(direct))


def test_backfill_rerun_replaces_only_its_runs(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    b = spark.read.parquet(os.path.join(tables, "bitfinex_trades.parquet"))
    p = spark.read.parquet(os.path.join(tables, "poloniex_trades.parquet"))
    archive = os.path.join(scratch, "archive")
    full = spark_rows(batch.hourly_runs_backfill(spark, b, p, archive))
    first = b.agg(F.min("landed_at")).first()[0]
    same_hour = F.date_trunc("hour", "landed_at") == F.date_trunc("hour", F.lit(first))
    batch.hourly_runs_backfill(spark, b.where(same_hour), p.where(same_hour), archive)
    assert_same_rows(spark_rows(read_archive(spark, archive).select("run_id", "exchange", "date", "type",
                                                                     "amount", "price")), full)


def test_archive_compaction_layout(spark, data_root, scratch):
    archive = spark.read.parquet(os.path.join(data_root, "odd", "trade_snapshots.parquet"))
    out = os.path.join(scratch, "by_day")
    report = batch.archive_compaction(spark, archive, out)
    compacted = spark.read.parquet(out)
    assert compacted.count() == archive.drop("run_id").distinct().count()
    assert report.agg(F.sum("rows_before")).first()[0] == archive.count()
    assert any(d.startswith("day=") for d in os.listdir(out))


def test_write_runs_keeps_other_runs(spark, scratch):
    archive = os.path.join(scratch, "archive")
    rows = [("r1", "bitfinex", "d", "buy", "1", "1"), ("r2", "bitfinex", "d", "buy", "1", "2")]
    df = spark.createDataFrame(rows, "run_id string, exchange string, date string, type string, "
                                     "amount string, price string")
    write_runs(df, archive)
    write_runs(df.where("run_id = 'r1'").withColumn("price", F.lit("9")), archive)
    got = sorted(spark_rows(read_archive(spark, archive).select("run_id", "price")))
    assert got == [("r1", "9"), ("r2", "2")]


def test_sequential_merges_keep_earlier_ones(spark, data_root, scratch):
    archive = spark.read.parquet(os.path.join(data_root, "sf0.001", "trade_snapshots.parquet")).drop("run_id")
    first = _trades(spark, [("bitfinex", "2024-02-01 00:05:00", "buy", "1.0", "100.0")])
    second = _trades(spark, [("bitfinex", "2024-02-01 00:50:00", "buy", "3.0", "200.0"),
                             ("poloniex", "2023-12-01 00:10:00", "sell", "2.0", "37000.0")])
    path = os.path.join(scratch, "serving")
    serving.create_serving_table(archive, path)
    serving.merge_trades(first, path)
    grown = archive.unionByName(first)
    serving.merge_trades(second, path)
    got = spark_rows(serving.read_serving_table(spark, path))
    expected = stats.hourly_statistics(distinct_trades(grown.unionByName(second)))
    assert_same_rows(got, spark_rows(expected))
    feb = [r for r in got if r[1] == "2024-02-01 00:00:00"]
    assert feb == [("bitfinex", "2024-02-01 00:00:00", "buy", 150.0, 2.0, 4.0)]


def test_hourly_conversion_names_its_snapshot_after_the_run_clock(spark, data_root, scratch):
    from tradeflow import jobs

    archive = os.path.join(scratch, "archive")
    tables = os.path.join(data_root, "sf0.001")
    got = jobs.hourly_conversion(spark, tables, datetime(2024, 1, 2, 3, 4, 5), archive)
    assert [d for d in os.listdir(archive) if d.startswith("run_id=")] == ["run_id=20240102T030405"]
    assert_same_rows(spark_rows(got), spark_rows(jobs.union_feeds(spark, tables)))


def test_numeric_quarantine_writes_two_tables(spark, data_root, scratch):
    from tradeflow import jobs

    out = os.path.join(scratch, "split")
    result = jobs.numeric_quarantine(spark, os.path.join(data_root, "odd"), out)
    trades = spark.read.parquet(os.path.join(out, "trades"))
    quarantined = spark.read.parquet(os.path.join(out, "quarantine"))
    assert "reason" not in trades.columns
    assert quarantined.where("reason IS NULL").count() == 0
    assert {r.reason for r in quarantined.select("reason").distinct().collect()} <= {
        "price", "amount", "price,amount"}
    assert trades.count() + quarantined.count() == result.count()
    assert trades.where("try_cast(price AS decimal(38,8)) IS NULL OR "
                        "try_cast(amount AS decimal(38,8)) IS NULL").count() == 0


def test_a_merge_that_broke_off_loses_no_trade(spark, scratch, monkeypatch):
    rows = [("bitfinex", "2024-01-01 10:00:00", "buy", "1.0", str(i)) for i in range(4)]
    path = os.path.join(scratch, "serving")
    serving.create_serving_table(_trades(spark, rows[:2]), path)
    with monkeypatch.context() as broken:
        broken.setattr(serving, "write_partitioned", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            serving.merge_trades(_trades(spark, rows[1:3]), path)
    serving.merge_trades(_trades(spark, rows[3:]), path)
    assert [r.sum_amount for r in serving.read_serving_table(spark, path).collect()] == [4.0]
