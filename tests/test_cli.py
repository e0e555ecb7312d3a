"""The command-line runner."""

from __future__ import annotations

import os

import pytest

from tradeflow.__main__ import job_names, job_options, main


def test_lists_runnable_jobs():
    names = job_names()
    assert "hourly_statistics" in names and "scan_bitfinex" in names
    assert "parquet_snapshot" not in names


def test_runs_a_job_into_parquet(spark, data_root, scratch):
    out = os.path.join(scratch, "daily")
    assert main(["daily_statistics", os.path.join(data_root, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_unknown_job_is_a_usage_error(data_root, scratch):
    assert main(["no_such_job", data_root, scratch]) == 2


def test_two_hours_of_landed_replies_become_two_snapshots(spark, scratch):
    # Made-up replies, landed as the minute job lands them.
    reply = '[{"timestamp":1704103200,"tid":1,"price":"1","amount":"2","exchange":"bitfinex","type":"buy"}]'
    spark.createDataFrame([("bitfinex", reply), ("poloniex", "[]")], "feed string, value string").write.partitionBy("feed").text(f"{scratch}/landing")
    for hour in ("2024-05-01T10:00:05", "2024-05-01T13:00:05+02:00"):
        out = f"{scratch}/out-{hour[:13]}"
        assert main(["landed_conversion", f"{scratch}/landing", out, "--set", f"run_ts={hour}", "--set", f"archive_path={scratch}/archive"]) == 0
    assert sorted(d for d in os.listdir(f"{scratch}/archive") if d[0] == "r") == ["run_id=20240501T100005", "run_id=20240501T110005"]


def test_job_parameters():
    options = job_options("ledger_load", ["url=jdbc:x", "properties.user=me", "properties.password=made up"])
    assert options == {"url": "jdbc:x", "properties": {"user": "me", "password": "made up"}}
    with pytest.raises(ValueError):
        job_options("ledger_load", ["run_ts=2024-01-01"])
