"""Near-duplicate documents by SimHash, compared as vertical bit planes."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.components import connected_components
from tradeflow.session import shared_root

BITS = 64


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number.

    A-Z are lower-cased, words are parted by ASCII white space, and each run
    of ``shingle`` words (all words, if fewer) is hashed with XXH64, seed 42.
    A bit is set if more than half of the hashes have it; a text without words
    gives 0.
    """
    words = text.encode("utf-8", "replace").lower().split()  # bytes: ASCII rules
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(itertools.accumulate((len(w) + 1 for w in words), initial=0))
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a : b - 1], 42) for a, b in zip(ends, ends[width:])), np.uint64, len(words) - width + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, text_hash, fingerprint`` of each row of ``docs(doc_id,
    text)``; a null text is an empty one."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = [fingerprint(t or "", shingle) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "text_hash": batch["text_hash"], "fingerprint": codes})

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    return rows.mapInPandas(run, "doc_id long, text_hash long, fingerprint long")


def bit_planes(codes: np.ndarray) -> np.ndarray:
    """Codes turned on their side: row p holds bit p of every code, 64 codes
    to a word, with two spare words at the end."""
    bits = np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    planes = np.zeros((BITS, (len(codes) + 63) // 64 + 2), dtype=np.uint64)
    packed = np.packbits(bits, axis=1, bitorder="little")
    planes.view(np.uint8)[:, : packed.shape[1]] = packed
    return planes


def _near_at(planes: np.ndarray, step: int, lanes: np.ndarray, words: np.ndarray, radius: int) -> np.ndarray:
    """Positions i whose code lies within ``radius`` bits of code i + step.

    ``lanes`` has a bit for each position to compare, in the words numbered
    ``words``. One pass over the planes counts the differing bits of 64 pairs
    at a time in counters of one word per binary digit; a count beyond the
    radius carries out of the last digit. Words in which no pair is left in
    the race are dropped on the way.
    """
    digits = max(1, radius.bit_length())
    spare = (1 << digits) - 1 - radius
    counter = [np.full(len(words), ~np.uint64(0) if spare >> d & 1 else 0, dtype=np.uint64) for d in range(digits)]
    skip, turn = divmod(step, 64)
    for p in range(BITS):
        other = planes[p, words + skip]
        if turn:
            other = (other >> np.uint64(turn)) | (planes[p, words + skip + 1] << np.uint64(64 - turn))
        carry = planes[p, words] ^ other
        for d in range(digits):
            counter[d], carry = counter[d] ^ carry, counter[d] & carry
        lanes = lanes & ~carry
        if p % 8 == 7:
            alive = lanes != 0
            if not alive.all():
                words, lanes, counter = words[alive], lanes[alive], [c[alive] for c in counter]
                if not len(words):
                    break
    at, lane = np.nonzero(np.unpackbits(lanes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return words[at] * 64 + lane


def linked(groups: np.ndarray, codes: np.ndarray, radius: int) -> np.ndarray:
    """The first position of each code's component, where codes of one group
    link at ``radius`` or fewer differing bits. Equal ``groups`` must be
    adjacent. Links are merged as they are found, never listed."""
    n = len(codes)
    root = np.arange(n)
    if n < 2:
        return root
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.r_[starts, n])
    after = np.repeat(starts + sizes, sizes) - np.arange(n)  # codes from here to the group's end
    padded = np.zeros((n + 63) // 64 * 64, dtype=np.int64)
    padded[:n] = after
    padded = padded.reshape(-1, 64)
    longest, planes = padded.max(axis=1), bit_planes(codes)
    words = np.arange(len(padded))
    for step in range(1, int(sizes.max())):
        words = words[longest[words] > step]
        lanes = np.packbits(padded[words] > step, axis=1, bitorder="little").view(np.uint64).ravel()
        left = _near_at(planes, step, lanes, words, radius)
        left = left[root[left] != root[left + step]]
        if len(left):
            for a, b in zip(left.tolist(), (left + step).tolist()):
                while root[a] != a:
                    a = root[a]
                while root[b] != b:
                    b = root[b]
                root[max(a, b)] = min(a, b)
            while not np.array_equal(root, up := root[root]):
                root = up
    return root


def _keys(code: Column, radius: int, expected: int) -> list[Column]:
    """Bucket keys such that two codes within ``radius`` bits share one.

    The code is cut into blocks; of b blocks, at least b - radius are equal.
    More blocks give longer keys, so buckets stay small as the input grows.
    """
    blocks = radius + 1
    while BITS * (blocks - radius) // blocks < 40 and 1 << (BITS * (blocks - radius) // blocks) < expected // 8:
        blocks += 1
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    part = [F.shiftrightunsigned(code, a).bitwiseAND(F.lit((1 << (b - a)) - 1 if b - a < 64 else -1)) for a, b in zip(cuts, cuts[1:])]
    return [F.xxhash64(F.lit(i), *(part[k] for k in kept)) for i, kept in enumerate(itertools.combinations(range(blocks), blocks - radius))]


def near_components(codes: DataFrame, radius: int = 3, tile: int = 4096, chunk: int = 100_000) -> DataFrame:
    """Components of distinct ``codes(fingerprint long)`` that link at
    ``radius`` or fewer differing bits: ``node, root`` for linked codes.

    Codes meet in buckets of equal key. A bucket of more than ``tile`` codes
    is split into tiles, and each pair of tiles is a bucket of its own, so no
    task holds more than a few tiles and no pair is missed. A bucket returns at
    most one edge per code.
    """
    keyed = codes.select("fingerprint", F.explode(F.array(*_keys(F.col("fingerprint"), radius, codes.count()))).alias("key"))
    large = keyed.groupBy("key").count().where(F.col("count") > tile).select("key", F.ceil(F.col("count") / tile).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    dealt = (
        keyed.join(large, "key", "left").fillna(1, ["tiles"])
        .select("key", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
        .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "fingerprint")
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                if sum(map(len, held)) < chunk:
                    continue
            if not held:
                continue
            rows = pd.concat(held, ignore_index=True)
            bucket, code = rows["bucket"].to_numpy(), rows["fingerprint"].to_numpy()
            # The last bucket may go on in the next batch.
            end = len(rows) if batch is None else int(np.searchsorted(bucket, bucket[-1]))
            root = linked(bucket[:end], code[:end], radius)
            found = root != np.arange(end)
            yield pd.DataFrame({"a": code[:end][found], "b": code[root[found]]})
            held = [rows.iloc[end:]] if end < len(rows) else []

    edges = dealt.repartition("bucket").sortWithinPartitions("bucket", "fingerprint").mapInPandas(run, "a long, b long")
    return connected_components(edges)


def _grouped(docs: DataFrame, shingle: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """The rows' fingerprints, and the root code of each distinct one."""
    shared_root(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()  # texts are read once
    codes = prints.groupBy("fingerprint").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"))
    roots = near_components(codes.select("fingerprint"), radius)
    rooted = codes.join(roots, codes.fingerprint == roots.node, "left")
    return prints, rooted.select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Group documents whose SimHashes are linked: ``doc_id, fingerprint,
    component_id``, one row per row of ``docs(doc_id, text)``.

    Two documents link when their fingerprints differ in ``radius`` or fewer
    bits; ``component_id`` is the smallest doc_id that links lead to. Null and
    blank texts have fingerprint 0 and link like others. Rows without a doc_id
    take part; a component that has only such rows has a null id. An empty
    table gives no rows; other columns are ignored.
    """
    prints, rooted = _grouped(docs, shingle, radius)
    first = rooted.groupBy("root").agg(F.min("first")["doc_id"].alias("component_id"))
    named = rooted.join(first, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Keep one whole row of each group of near-duplicates: that with the
    smallest doc_id (null last) and, of equal ids, the smallest text hash.
    Rows that agree in both are kept once. Columns stay as they are."""
    id_key = lambda c: F.coalesce(c.cast("long"), F.lit(-(1 << 63)))
    first = _grouped(docs, shingle, radius)[1].groupBy("root").agg(F.min("first").alias("first"))
    first = first.select(id_key(F.col("first.doc_id")).alias("id_key"), "first.text_hash")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), id_key(F.col("doc_id")).alias("id_key"), F.xxhash64(text).alias("text_hash"))
    keys = ["id_key", "text_hash"]
    return rows.join(first, keys, "left_semi").dropDuplicates(keys).select("row.*")
