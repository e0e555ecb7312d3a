"""The stream replay against a plain-Python run of the streaming rule:
per feed, landed objects in order of landing time then name, one object per
micro-batch, a 10-minute watermark behind the largest trade time of earlier
batches, late rows dropped and repeats of kept rows dropped."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from tests.support import assert_same_rows, spark_rows
from tradeflow import jobs

DELAY = dt.timedelta(minutes=10)
UTC = dt.timezone.utc


def _trade_time(date):
    if date is None or len(date) != 19:
        return None
    try:
        t = dt.datetime.strptime(date, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return t.replace(tzinfo=UTC) if t.strftime("%Y-%m-%d %H:%M:%S") == date else None


def _epoch_date(ts):
    if ts is None or not (-62135596800 <= ts <= 253402300799):
        return None
    return (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=ts)).strftime("%Y-%m-%d %H:%M:%S").rjust(19, "0")


def _simulate(rows_by_feed):
    kept, late = set(), defaultdict(int)
    for feed, rows in rows_by_feed.items():
        objects = defaultdict(list)
        first_landed = {}
        for obj, landed, row in rows:
            objects[obj].append(row)
            first_landed[obj] = min(landed, first_landed.get(obj, landed))
        seen_max = None
        for obj in sorted(objects, key=lambda o: (first_landed[o], o)):
            watermark = seen_max - DELAY if seen_max is not None else None
            batch_max = None
            for row in objects[obj]:
                et = _trade_time(row[1])
                if et is None:
                    continue
                batch_max = et if batch_max is None else max(batch_max, et)
                if watermark is not None and et < watermark:
                    late[(feed, et.strftime("%Y-%m-%d %H:00:00"))] += 1
                else:
                    kept.add((feed, *row, et))
            if batch_max is not None:
                seen_max = batch_max if seen_max is None else max(seen_max, batch_max)
    return kept, late


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_follows_the_streaming_rule(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    b = spark.read.parquet(os.path.join(tables, "bitfinex_trades.parquet")).collect()
    p = spark.read.parquet(os.path.join(tables, "poloniex_trades.parquet")).collect()
    rows = {
        "bitfinex": [(r.object_name, r.landed_at, (r.exchange, _epoch_date(r.timestamp), r.type, r.amount, r.price))
                     for r in b],
        "poloniex": [(r.object_name, r.landed_at, ("poloniex" if r.date is not None else None, r.date, r.type,
                                                   r.amount, r.rate)) for r in p],
    }
    kept, late = _simulate(rows)
    got = jobs.stream_distinct_trades(spark, tables)
    expected = [(f, e, d, t, a, pr, et.replace(tzinfo=None)) for f, e, d, t, a, pr, et in kept]
    assert_same_rows(spark_rows(got), expected, got.columns)
    got_late = jobs.stream_late_rows(spark, tables)
    assert_same_rows(spark_rows(got_late), [(f, h, n) for (f, h), n in late.items()], got_late.columns)
