"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int, longest: int) -> DataFrame:
    """``doc_id, text, label`` of ``limit`` labelled documents chosen by the
    hash of doc_id, but for those of more than ``longest`` characters.

    ``labels(doc_id, label)`` may repeat ids (the larger label counts) and hold
    nulls (left out). Rows don't depend on how the tables are partitioned.
    """
    known = labels.dropna(subset=["doc_id", "label"]).groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)  # at most `limit` rows to broadcast
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select("doc_id", text.alias("text")).join(F.broadcast(chosen), "doc_id").where(F.length("text") <= longest)
    return found.groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("doc_id", "text", "label").orderBy("doc_id")
