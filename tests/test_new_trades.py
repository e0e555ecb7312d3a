"""Archiving only new trades, and statistics that grow with them. Trades are made
up for the test."""

import os
from datetime import datetime

import pytest

from tests.support import assert_same_rows, spark_rows
from tradeflow import jobs
from tradeflow.operators.known import day_filters, maybe_known, without_known
from tradeflow.plans import batch
from tradeflow.schemas import TRADE_COLUMNS

TRADES = "exchange string, date string, type string, amount string, price string"
LANDED = "timestamp long, tid long, price string, amount string, exchange string, type string, object_name string, landed_at timestamp"


def test_filters_hold_back_true_repeats_only(spark):
    rows = [("bitfinex", None if i % 50 == 0 else f"2024-01-0{i % 3 + 1} 10:00:00", None if i % 7 == 0 else "buy", "1", str(i)) for i in range(4000)]
    archive, new = spark.createDataFrame(rows[:3000], TRADES), spark.createDataFrame(rows[2000:], TRADES)
    filters = day_filters(archive.limit(1000), 1).unionByName(day_filters(archive, 1))
    judged = {r.price: r.known for r in maybe_known(new, filters, 1).collect()}
    assert len(judged) == 2000 and all(judged[str(i)] for i in range(2000, 3000))
    assert sum(judged[str(i)] for i in range(3000, 4000)) < 100
    assert_same_rows(spark_rows(without_known(new, archive, filters, 1)), rows[3000:])
    none = archive.limit(0)
    assert without_known(new, none, day_filters(none)).count() == 2000 and without_known(none, archive, filters, 1).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_first_run_that_landed_a_row_archives_it(spark, data_root, folder, scratch):
    tables = os.path.join(data_root, folder)
    found = jobs.archive_new_trades(spark, tables, f"{scratch}/archive")
    runs = spark.read.parquet(f"{tables}/trade_snapshots.parquet")
    backfill = jobs.hourly_runs_backfill(spark, tables)
    expected = {}
    for r in backfill.collect():
        row = tuple(r[c] for c in TRADE_COLUMNS)
        expected[row] = min(r.run_id, expected.get(row, r.run_id))
    for r in runs.collect():
        expected.pop(tuple(r[c] for c in TRADE_COLUMNS), None)
    assert_same_rows(spark_rows(found), [(run, *row) for row, run in expected.items()])
    files = {f: os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(f"{scratch}/archive/") for f in fs if "run_id=" in d}
    assert jobs.archive_new_trades(spark, tables, f"{scratch}/archive").count() == len(expected)
    assert files == {f: os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(f"{scratch}/archive/") for f in fs if "run_id=" in d}


def test_late_rows_of_a_run_join_its_snapshot(spark, scratch):
    row = lambda tid, minute: (1704103200 + tid, tid, "1.5", "2", "bitfinex", "buy", "o", datetime(2024, 1, 1, 10, minute))
    earlier, none = spark.createDataFrame([], TRADES), spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/odd/poloniex_trades.parquet").limit(0)
    run = lambda *rows: batch.archive_new_trades(spark, earlier, spark.createDataFrame(list(rows), LANDED), none, f"{scratch}/archive")
    assert run(row(1, 1), row(2, 2)).count() == 2
    assert run(row(2, 2), row(3, 59)).select("run_id").distinct().count() == 1
    assert run(row(3, 59)).count() == 3


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sums_give_the_merged_statistics(spark, data_root, folder, scratch):
    tables = os.path.join(data_root, folder)
    merged = jobs.hourly_stats_merge(spark, tables)
    for _ in range(2):  # a repeated run adds nothing
        found = jobs.hourly_stats_incremental(spark, tables, f"{scratch}/archive", f"{scratch}/sums")
        assert_same_rows(spark_rows(found), spark_rows(merged), found.columns, exact=True)
