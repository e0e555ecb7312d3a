"""Corpus jobs. Each takes a session and the folder holding the input tables
(``<name>.parquet``), works on a whole table and returns a DataFrame.

Tables read: ``documents`` (doc_id, text, lang, source, ...), ``labels``
(doc_id, quality, toxic), ``pages`` (page_id, url, html), ``benchmark`` (text) and
``embeddings`` (vec_id, embedding, label). Intermediate files go to the shared folder that the session names
in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm import collocations, hamming_search, importance, main_text, mixing, packing, personal_data, quality, records, simhash, spotsigs, toxicity, vector_groups
from tradeflow.llm.token_ids import tokenizer_path
from tradeflow.session import new_work_path
from tradeflow.sources.tables import read_table


def _fold(folds: int) -> Column:
    """A fixed fold for each document, from its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mixture of sources that favours small
    ones: ``slot`` numbers blocks of one source, ``position`` rows in a block."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source")
    return mixing.mix(docs).drop("row")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out for
    evaluation (``held_out``)."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return _predictions(quality.score(docs, quality.fit(docs, labels)), held_out)


def toxicity_model(docs: DataFrame, tables_dir: str) -> toxicity.ToxicityModel:
    """A model fitted to four fifths of the labelled documents."""
    labels = read_table(docs.sparkSession, tables_dir, "labels").where(_fold(5) != 0)
    return toxicity.fit(docs, labels.select("doc_id", F.col("toxic").alias("label")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out for
    evaluation (``held_out``)."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return _predictions(toxicity.score(docs, toxicity_model(docs, tables_dir)), F.coalesce(_fold(5) == 0, F.lit(False)))


def _predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("row.doc_id", "score").select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token ids in sequences of 2048, one row per piece with
    the checksum of its ids."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates
    it belongs to."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    return main_text.extract(pages, main_text.fit(pages)).select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest of all embeddings, by Hamming distance of their sign
    codes, for every embedding whose id is divisible by 50."""
    codes = hamming_search.stored(hamming_search.sign_codes(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding"), "sign-codes")
    return hamming_search.nearest(codes, codes.where("id % 50 = 0"), k=10)


def stored_token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as binary records of token ids, read the files back
    and describe every document from them."""
    folder = new_work_path(spark, "token-records")
    records.write_records(read_table(spark, tables_dir, "documents"), folder, tokenizer_path())
    return records.read_records(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and checksum of the spans in
    fixed formats, and all spans with those that context reveals."""
    found = personal_data.personal_data(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)),
        F.sha2(personal_data.spelled(F.col("base")), 256).alias("base_sha256"), personal_data.spelled(F.col("spans")).alias("spans"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SpotSigs fingerprint of every document, held against an edited copy and
    against the next document."""
    return spotsigs.compare_with_next(read_table(spark, tables_dir, "documents"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark's
    texts, with the weight and score of every document."""
    return importance.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly equal embeddings of one label, and which of each to keep."""
    return vector_groups.near_duplicates(read_table(spark, tables_dir, "embeddings"))
