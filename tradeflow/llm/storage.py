"""Intermediate results as files in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.session import new_work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Later steps then neither repeat the work nor lose it with an executor, and
    Spark knows the size when it picks a join.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_written_order(files: DataFrame) -> DataFrame:
    """Rows of a Parquet folder, as just read, in the order one job wrote them.

    A scan takes up large files first, so rows that were sorted when written
    don't come back sorted. Part numbers of more than five digits make names
    longer, so shorter names go first.
    """
    name = F.col("_metadata.file_name")
    return files.orderBy(F.length(name), name, "_metadata.row_index")
