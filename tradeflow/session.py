"""Session settings and the shared work folder jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Trade times are UTC text; parsing and formatting them must not follow the
    caller's local zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    It is read from ``spark.checkpoint.dir``. Only a local session that names
    none gets a private temporary folder; on a cluster every executor must
    reach the folder, so a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tradeflow-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/tradeflow/{name}/{uuid.uuid4().hex}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made itself, on whatever file
    system it lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system it lies."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark._jsc.hadoopConfiguration()).exists(file)
