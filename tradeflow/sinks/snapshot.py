"""The Parquet archive: one ``run_id=<id>`` partition per conversion run.

Writes use dynamic partition overwrite, so writing a run replaces that run's
partition only and a retried or repeated run is idempotent; other runs stay
untouched. Before a write of many partitions, rows are sorted into ranges of
the partition column and a hash of the row: small partitions get one file or
two, and one that holds a large share of the rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F


def write_partitioned(df: DataFrame, path: str, column: str) -> None:
    """Replace the ``column`` partitions present in ``df`` under ``path``. There
    are as many writing tasks as the session has shuffle partitions."""
    _write(df, path, column, "overwrite")


def append_partitioned(df: DataFrame, path: str, column: str) -> None:
    """Add rows to the ``column`` partitions under ``path``; no file there changes."""
    _write(df, path, column, "append")


def _write(df: DataFrame, path: str, column: str, mode: str) -> None:
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartitionByRange(tasks, column, F.xxhash64(*df.columns))
    dealt.write.mode(mode).option("partitionOverwriteMode", "dynamic").option("compression", "snappy").partitionBy(column).parquet(path)


def write_folder(df: DataFrame, path: str, column: str, value: object) -> None:
    """Replace one ``column=value`` partition by the rows of ``df``. Unlike a
    partitioned write this leaves a readable folder even without rows."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(f"{path.rstrip('/')}/{column}={value}")


def read_or_empty(spark: SparkSession, path: str, schema: str, source: str = "parquet") -> DataFrame:
    """Read a folder; one that no run has written yet has no rows."""
    try:
        return spark.read.schema(schema).load(path, format=source)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_snapshot(trades: DataFrame, archive_path: str, run_id: str) -> None:
    """Archive one run's trades under ``run_id``, replacing only that run: also
    by nothing, if there are no trades. One file per writing task; no extra
    shuffle."""
    write_folder(trades, archive_path, "run_id", run_id)


def write_runs(trades_with_run: DataFrame, archive_path: str) -> None:
    """Archive many runs at once; each ``run_id`` present is replaced."""
    write_partitioned(trades_with_run, archive_path, "run_id")


_ARCHIVE_SCHEMA = "exchange string, date string, type string, amount string, price string, run_id string"


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archive with ``run_id`` as text, whatever the names look like."""
    return read_or_empty(spark, archive_path, _ARCHIVE_SCHEMA)


def read_snapshot(spark: SparkSession, archive_path: str, run_id: str) -> DataFrame:
    """One run's trades, read from its own folder only: the rest of the
    archive, however many runs it holds, is not even listed."""
    run_folder = f"{archive_path.rstrip('/')}/run_id={run_id}"
    return (
        spark.read.option("basePath", archive_path).schema(_ARCHIVE_SCHEMA).parquet(run_folder)
        .drop("run_id")
    )
