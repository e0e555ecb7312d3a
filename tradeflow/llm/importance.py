"""Drawing documents whose words resemble a target text collection.

Words and runs of words are hashed into buckets. A bucket gains weight by how
much more often the target has it than the documents do, and a document's
weight is the sum over its features. Adding Gumbel noise to the weights and
taking the highest sums draws without replacement, in proportion to how likely
the target is to hold such a document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.ranking import numbered

# What each byte of UTF-8 text becomes: letters their small form, digits and the
# bytes of all characters beyond ASCII themselves, the rest a blank.
BYTE_TABLE = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words(text: bytes) -> list[bytes]:
    """Lower-cased words of a UTF-8 text: runs of letters and digits, and of all
    characters beyond ASCII."""
    return text.translate(BYTE_TABLE).split()


def features(found: list[bytes], longest: int) -> list[int]:
    """CRC-32 of every run of 1 to ``longest`` words joined by a blank. The
    checksum of a run continues that of the run without its last word."""
    seeds = list(map(crc32, found))
    hashes = seeds.copy()
    for length in range(1, longest):
        seeds = [crc32(b" " + word, seed) for seed, word in zip(seeds, found[length:])]
        hashes += seeds
    return hashes


def feature_counts(texts: DataFrame, longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many features of all ``texts(text)`` fall into each bucket. Each task
    sends at most one row a bucket."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            seen: Counter[int] = Counter()
            for text in batch["text"]:
                seen.update(features(words(text), longest))
            hashes = np.fromiter(seen.keys(), np.int64, len(seen))
            np.add.at(total, hashes % buckets, np.fromiter(seen.values(), np.int64, len(seen)))
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    found = _bytes(texts).mapInPandas(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, dtype=np.int64)
    for row in found.collect():  # at most one row a bucket
        counts[row.bucket] = row.n
    return counts


def _bytes(texts: DataFrame, *columns: Column) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return texts.select(*columns, text.cast("binary").alias("text"))


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier a bucket is in the target,
    rounded down, with one feature added to every bucket of both."""
    size = len(documents)
    all_documents, all_target = float(documents.sum() + size), float(target.sum() + size)
    ratios = ((t + 1.0) * all_documents / ((s + 1.0) * all_target) for s, t in zip(documents.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of each row of ``docs(doc_id,
    text)``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = words(text)
                hashes = np.array(features(found, longest), dtype=np.int64)
                rows.append((len(found), len(hashes), int(gains[hashes % len(gains)].sum())))
            out = pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield out.astype({"doc_id": "Int64"})

    keyed = _bytes(docs, F.col("doc_id").cast("long").alias("doc_id"))
    return keyed.mapInPandas(run, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` % of the documents with ``least_words`` words or more, by
    their likeness to ``target(text)``.

    Returns every row of ``docs(doc_id, text)`` as ``doc_id, n_features, weight,
    score, rank``. ``score`` is the weight plus noise that depends on ``seed`` and
    doc_id alone; the highest scores are drawn and have a rank from 1, ties in
    order of doc_id (null first), the others have none. A null text is empty;
    texts without words weigh 0; repeated rows are drawn each; an empty target
    leaves every bucket near its share in the documents; no rows give no rows.
    Other columns are ignored.
    """
    gains = bucket_gains(feature_counts(docs, longest, buckets), feature_counts(target, longest, buckets))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(draw)))
    scored = weigh(docs, gains, longest).withColumns({"score": F.col("weight") + noise, "short": F.col("n_words") < least_words})
    placed = numbered(scored, [F.col("short"), F.desc("score"), F.col("doc_id")])
    drawn = placed.where(~F.col("short")).count() * percent // 100
    rank = F.when(~F.col("short") & (F.col("place") <= drawn), F.col("place"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
