"""Every job with reference SQL returns the same rows as DuckDB does on the
same tables, at the smallest scale and on the table copies with nulls,
repeated rows and repeated keys. Doubles must match bit for bit: means are
exact decimal sums divided once, so no summation order can creep in."""

from __future__ import annotations

import os

import pytest

from tests.support import assert_same_rows, duck, spark_rows
from tradeflow import jobs
from tradeflow.reference_sql import REFERENCE_SQL
from tradeflow.session import new_work_path
from tradeflow.sinks.snapshot import write_runs


def _run_job(spark, name, tables_dir):
    if name == "parquet_snapshot":
        archive = new_work_path(spark, "archive")
        write_runs(spark.read.parquet(os.path.join(tables_dir, "trade_snapshots.parquet")), archive)
        return jobs.parquet_snapshot(spark, tables_dir, archive)
    return getattr(jobs, name)(spark, tables_dir)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    result = _run_job(spark, name, tables_dir)
    expected = duck(tables_dir).execute(REFERENCE_SQL[name]).fetchall()
    assert_same_rows(spark_rows(result), expected, result.columns, exact=True)
