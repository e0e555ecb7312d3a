"""Phrases whose words come together more often than their parts suggest.

Each position of a text starts a suffix, of which the first words matter. Tasks
count the suffixes they read, cut to every length up to the longest phrase, and
send them on by a hash of their words, so that all occurrences of a phrase meet
in one place, while no word or pair of words, however common, does so with all
that follows it. There, suffixes are sorted word by word, and groups that are too
small to hold a frequent phrase are left unsorted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.llm.storage import stored

# What each byte of UTF-8 text becomes: capitals A-Z their small letter, a tab a
# blank, and the marks and line ends that part phrases a comma.
BYTE_TABLE = bytes(0x2C if b in b".,;:!?\n\x0b\x0c\r" else 0x20 if b == 0x09 else b for b in range(256)).lower()
_PARTED = "lang string, route int, length int, words binary, counts binary"


def tokens(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text, with a comma wherever a phrase can't go on."""
    return text.translate(BYTE_TABLE).replace(b",", b" , ").split()


def _suffixes(ids: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the distinct runs of so many ``ids`` without a 0, one a
    row, and how often each occurs."""
    size = int(ids.max()) + 1
    at = np.flatnonzero(ids)
    runs, kinds = np.arange(size)[:, None], ids[at]  # kinds[i]: the row in `runs` that starts at at[i]
    counts = np.bincount(kinds, minlength=size)
    yield runs[counts > 0], counts[counts > 0]
    for length in range(2, longest + 1):
        inside = at + length - 1 < len(ids)
        at, kinds = at[inside], kinds[inside]
        following = ids[at + length - 1]
        at, kinds, following = at[following > 0], kinds[following > 0], following[following > 0]
        keys, kinds, counts = np.unique(kinds * size + following, return_inverse=True, return_counts=True)
        runs = np.column_stack([runs[keys // size], keys % size])
        yield runs, counts


def _routed(lang: str, ids: np.ndarray, words: list[bytes], hashes: np.ndarray, longest: int, routes: int) -> Iterator[tuple]:
    for runs, counts in _suffixes(ids, longest):
        mixed = np.zeros(len(runs), dtype=np.uint64)
        for column in runs.T:
            mixed = (mixed ^ hashes[column]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        route = (mixed % np.uint64(routes)).astype(np.int64)
        order = np.argsort(route, kind="stable")
        ends = np.searchsorted(route[order], np.arange(routes + 1))
        for r in np.flatnonzero(np.diff(ends)):
            own = order[ends[r] : ends[r + 1]]
            text = b" ".join(map(words.__getitem__, runs[own].ravel().tolist()))
            yield lang, int(r), runs.shape[1], text, counts[own].astype("<i8").tobytes()


def route_suffixes(docs: DataFrame, longest: int, routes: int, held_tokens: int = 1_000_000) -> DataFrame:
    """Suffixes of ``docs(lang, text)`` counted within stretches of about
    ``held_tokens`` words: for each language, route and length, the words of all
    distinct ones in a row and their counts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number: defaultdict[bytes, int] = defaultdict(count().__next__)
        found: defaultdict[str, list[np.ndarray]] = defaultdict(list)
        held = 0

        def flush() -> Iterator[pd.DataFrame]:
            nonlocal held
            words = list(number)
            hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
            for lang, parts in found.items():
                ids = np.concatenate(parts)
                if ids.any():
                    yield pd.DataFrame(list(_routed(lang, ids, words, hashes, longest, routes)), columns=["lang", "route", "length", "words", "counts"])
            number.clear()
            found.clear()
            number.default_factory = count().__next__
            held = 0

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                number[b","]  # always 0
                parts = tokens(text)
                parts.append(b",")
                found[lang].append(np.fromiter(map(number.__getitem__, parts), np.int64, len(parts)))
                held += len(parts)
                if held >= held_tokens:
                    yield from flush()
        yield from flush()

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), text.alias("text")).mapInPandas(run, _PARTED)


def frequent_suffixes(words: np.ndarray, counts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``words`` that together occur ``least`` times or more: one pointer
    for each distinct row, and its total.

    Rows hold word numbers, -1 after the end. Pointers to them are sorted by
    three-way quicksort on one word at a time: each part is split into rows whose
    word is less than, equal to or greater than that of a row in its middle, and
    the equal ones go on with their next word. Parts with a total below ``least``
    are abandoned. All parts of a round are split in the same array operations.
    """
    pointers, longest = np.arange(len(words)), words.shape[1]
    for column in words.T:  # a word too rare at its place is too rare in any part
        if len(pointers):
            totals = np.bincount(column[pointers] + 1, counts[pointers])
            pointers = pointers[(totals[column[pointers] + 1] >= least) | (column[pointers] < 0)]
    sizes, depth = np.array([len(pointers)]), np.zeros(1, dtype=np.int64)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(pointers):
        starts = np.cumsum(sizes) - sizes
        totals = np.add.reduceat(counts[pointers], starts)
        pivots = words[pointers[starts + sizes // 2], np.minimum(depth, longest - 1)]
        ended = depth == longest
        enough = totals >= least
        done.append((pointers[starts[ended & enough]], totals[ended & enough]))
        going = enough & ~ended
        pointers = pointers[np.repeat(going, sizes)]
        sizes, depth, pivots = sizes[going], depth[going], pivots[going]
        part = np.repeat(np.arange(len(sizes)), sizes)
        own = words[pointers, depth[part]]
        side = np.where(own < pivots[part], 0, np.where(own == pivots[part], 1, 2))
        side += 3 * part
        split = np.bincount(side, minlength=3 * len(sizes))
        pointers = pointers[np.argsort(side.astype(np.min_scalar_type(3 * len(sizes))), kind="stable")]
        # After the end of a phrase there is nothing left to compare.
        depth = np.column_stack([depth, np.where(pivots < 0, longest, depth + 1), depth]).ravel()[split > 0]
        sizes = split[split > 0]
    found, totals = (np.concatenate(c) for c in zip(*done)) if done else (np.empty(0, np.int64),) * 2
    return found, totals


def _count_route(group: pd.DataFrame, longest: int, least: int) -> pd.DataFrame:
    number: defaultdict[bytes, int] = defaultdict(count().__next__)
    rows, counts, all_words = [], [], 0
    for length, text, held in zip(group["length"], group["words"], group["counts"]):
        parts = text.split(b" ")
        ids = np.fromiter(map(number.__getitem__, parts), np.int64, len(parts)).reshape(-1, length)
        rows.append(np.pad(ids, ((0, 0), (0, longest - length)), constant_values=-1))
        counts.append(np.frombuffer(held, "<i8"))
        all_words += int(counts[-1].sum()) if length == 1 else 0
    words, names = np.concatenate(rows), [w.decode() for w in number]
    found, totals = frequent_suffixes(words, np.concatenate(counts), least)
    phrases = [[names[i] for i in row if i >= 0] for row in words[found].tolist()]
    return pd.DataFrame({"lang": group["lang"].iloc[0], "words": [*phrases, []], "n": [*totals.tolist(), all_words]})


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10, route_bytes: int = 2 << 20) -> DataFrame:
    """Words and phrases of up to ``longest`` words that occur ``least`` times or
    more in a language: ``lang, words, n``. Rows without words add up to the
    number of all words. There is a route for each ``route_bytes`` of text."""
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    parted = route_suffixes(docs, longest, size // route_bytes + 1)
    return parted.groupBy("lang", "route").applyInPandas(lambda g: _count_route(g, longest, least), "lang string, words array<string>, n long")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, absorbed_percent: int = 50, most: int = 2000) -> DataFrame:
    """The ``most`` highest-scoring phrases of 2 to ``longest`` words in each
    language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z), parted at ``. , ; : ! ?`` and line ends, and split
    into words at blanks and tabs. A phrase that occurs ``a`` times, at least
    ``least``, is cut in two parts that occur ``l`` and ``r`` times wherever that
    makes ``a * a / (l * r)`` smallest; that ratio in millionths, rounded down, is
    its score. A phrase goes if a longer one that holds it occurs in at least
    ``absorbed_percent`` of its places. ``n`` counts all words of the language.

    Equal scores rank by ``a``, then by the phrase's bytes. A null language is
    ``und``, a null text is empty, repeated rows count each time, an empty table
    gives no rows, and other columns are ignored.
    """
    counts = stored(phrase_counts(docs, longest, least), "phrases")
    sizes = counts.where(F.size("words") == 0).groupBy("lang").agg(F.sum("n").alias("n"))
    named = counts.where(F.size("words") > 0).select("lang", F.array_join("words", " ").alias("phrase"), "words", "n")
    phrases = named.where(F.size("words") > 1).select("lang", "phrase", "words", F.col("n").alias("a"))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    known = lambda name, number: named.select("lang", F.col("phrase").alias(name), F.col("n").alias(number))
    cuts = (
        phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
        .select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"), part(F.col("cut") + 1, F.size("words")).alias("rest"))
        .join(known("first", "l"), ["lang", "first"]).join(known("rest", "r"), ["lang", "rest"])
    )
    wide = lambda c: F.col(c).cast("decimal(15,0)")  # products keep all their digits
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (wide("a") * wide("a")), wide("l") * wide("r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("cut"))
    inner = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), i -> array_join(slice(words, i, m), ' '))))"
    )
    longer = phrases.where(F.size("words") > 2).select("lang", F.explode(F.array_distinct(inner)).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    left = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a")))
    # The best of each piece of a language first, so that one task ranks no more than a fixed number.
    best = left.withColumn("piece", F.pmod(F.xxhash64("phrase"), F.lit(16)))
    for keys in (["lang", "piece"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
