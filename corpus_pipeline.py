"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and works on what the stage before
it kept: toxic documents go, one of each group of near-duplicates stays,
personal data is masked, sources are interleaved to their target weights, and
the documents are packed into sequences. ``sf_dir`` holds the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm import jobs, mixing, packing, personal_data, simhash, toxicity
from tradeflow.llm.storage import in_written_order, stored
from tradeflow.llm.token_ids import tokenizer_path
from tradeflow.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half."""
    return toxicity.score(docs, jobs.toxicity_model(docs, sf_dir)).where(F.col("score") < 0.5).select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that SimHash links."""
    return simhash.keep_one(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data masked."""
    return personal_data.redact(docs)


def in_mixed_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in an order that follows the sources' target weights."""
    return mixing.mixed_order(docs)


def in_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences that follow the order
    in which the stage before wrote them."""
    return packing.pack(in_written_order(docs), tokenizer_path())


STAGES = [
    ("toxicity", without_toxic),
    ("near-duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("mixing", in_mixed_order),
    ("packing", in_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared
    folder and read again, so a failure repeats one stage at most."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
