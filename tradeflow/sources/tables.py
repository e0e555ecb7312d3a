"""Parquet tables in a tables folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table. Later ``select``s and filters prune columns and push
    predicates into the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))
