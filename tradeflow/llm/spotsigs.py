"""Document fingerprints from SpotSigs: what follows common words.

Articles and other common words are spread evenly over running text but rare in
menus and adverts. Each one anchors a signature: itself and the next content
words. The set of a text's signatures is its fingerprint.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.llm.components import connected_components
from tradeflow.llm.storage import stored

# Common words of English, German, French and Spanish that anchor signatures.
ANCHORS = frozenset("""
a an and are as at be but by for from had has have in is it of on or that the there this to was were which with
als am auch auf aus bei das dem den der des die ein eine einem einen einer es für im ist mit nicht sich sie sind und von war wird zu
au aux avec ce cette dans de des du elle en est et il la le les mais ne ou par pas pour que qui se sont sur un une
al como con del el ella en es esta este la las lo los más no para pero por que se su sus un una y
""".split())
CHAIN = 2
_WORD = re.compile(r"\w+")


def signatures(text: str) -> np.ndarray:
    """Sorted distinct 32-bit signatures of a text.

    Words are compared in lower case. Content words are all but the anchors; a
    chain at the text's end may be shorter. A text without anchors has a
    signature for the chain from every word, and one without words has none.
    """
    content: list[str] = []
    spots: list[tuple[str, int]] = []
    for word in _WORD.findall(text.lower()):
        if word in ANCHORS:
            spots.append((word, len(content)))
        else:
            content.append(word)
    spots = spots or [("", i) for i in range(len(content))]
    hashed = xxhash.xxh32_intdigest
    return np.array(sorted({hashed(" ".join((a, *content[i : i + CHAIN]))) for a, i in spots}), dtype=">u4")


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets, or 0 if it is below
    ``least``. Sets whose sizes alone rule that out aren't compared; two empty
    sets are equal."""
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if not small or small < least * large:
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    found = shared / (small + large - shared)
    return found if found >= least else 0.0


def in_order(docs: DataFrame, buckets: int) -> DataFrame:
    """``docs(doc_id, text)`` so that each row is followed by its successor.

    Rows are dealt to buckets of neighbouring ids and sorted in them; the first
    row of the next bucket is repeated at a bucket's end with ``guest`` true, and
    the very first row at the end of the last. Null ids come first, equal ids
    in the order of their texts' hashes.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    id_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    keyed = docs.select(F.col("doc_id").cast("long"), text.alias("text"), id_key.alias("id_key"), id_key.cast("double").alias("place"))
    parts = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(keyed.approxQuantile("place", parts, 0.2 / buckets))) if parts else []
    dealt = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="place", outputCol="bucket").transform(keyed) if cuts else keyed.withColumn("bucket", F.lit(0.0))
    # One row per bucket: which id comes first, and which bucket lies before.
    along = Window.orderBy("bucket")
    firsts = dealt.groupBy("bucket").agg(F.min("id_key").alias("id_key"))
    before = F.coalesce(F.lag("bucket").over(along), F.max("bucket").over(Window.partitionBy()))
    guests = (
        dealt.join(F.broadcast(firsts.select("id_key", before.alias("before"))), "id_key")
        .groupBy("before", "id_key").agg(F.min_by(F.struct("doc_id", "text"), F.xxhash64("text")).alias("first"))
        .select("first.doc_id", "first.text", "id_key", F.col("before").alias("bucket"), F.lit(True).alias("guest"))
    )
    own = dealt.select("doc_id", "text", "id_key", "bucket", F.lit(False).alias("guest"))
    return own.unionByName(guests).repartition("bucket").sortWithinPartitions("bucket", "guest", "id_key", F.xxhash64("text"))


def compare_with_next(docs: DataFrame, buckets: int | None = None) -> DataFrame:
    """Fingerprint every row of ``docs(doc_id, text)`` and hold it against an
    edited text and against the next document in ascending order of doc_id
    (after the last: the first).

    The edited text has its last half, rounded down, replaced by as much of the
    next document's beginning. Returns ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint`` (signatures in hexadecimal), ``near_edited``
    and ``near_next`` (``likeness``). A null text is empty; a sole row is its own
    successor; an empty table gives no rows; other columns are ignored.
    """
    buckets = buckets or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            out = []
            for doc_id, text, guest in zip(batch["doc_id"].astype("Int64"), batch["text"], batch["guest"]):
                signed = signatures(text)
                if last:
                    own_id, own, mine = last
                    half = len(own) // 2
                    edited = own[: len(own) - half] + text[:half]
                    changed = signatures(edited)
                    out.append((own_id, len(own), sha256(edited.encode("utf-8", "replace")).hexdigest(), mine.tobytes().hex(), changed.tobytes().hex(), likeness(mine, changed), likeness(mine, signed)))
                last = None if guest else (doc_id, text, signed)
            names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
            yield pd.DataFrame(out, columns=names).astype({"doc_id": "Int64", "n_chars": "int64", "near_edited": float, "near_next": float})

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return in_order(docs, buckets).select("doc_id", "text", "guest").mapInPandas(run, schema)


def length_parts(least: float, longest: int) -> list[int]:
    """Set sizes at which parts begin, such that a set of one part can only be
    ``least`` alike to sets of the same part or of the next one."""
    starts = [1]
    while starts[-1] <= longest:
        starts.append(int(starts[-1] / least + 1e-9) + 1)
    return starts


def _first_of(cell: pd.DataFrame, least: float) -> pd.DataFrame:
    """Link the sets of one bucket: ``a, b`` for each set that isn't the first of
    those it leads to."""
    cell = cell.sort_values(["size", "node"], ignore_index=True)
    sets, sizes, tiles = [np.frombuffer(s, ">u4") for s in cell["signed"]], cell["size"].to_numpy(), cell["tile"].to_numpy()
    across = cell["low"].iloc[0] < cell["high"].iloc[0]  # pairs within a tile have their own bucket
    root = np.arange(len(cell))
    for i in range(1, len(cell)):
        # Sets are sorted by size, so those large enough for this one lie together.
        for j in range(int(np.searchsorted(sizes, least * sizes[i] - 1e-9)), i):
            if root[i] != root[j] and not (across and tiles[i] == tiles[j]) and likeness(sets[j], sets[i], least):
                root[np.isin(root, (root[i], root[j]))] = min(root[i], root[j])
    node, held = cell["node"].to_numpy(), np.flatnonzero(root != np.arange(len(cell)))
    return pd.DataFrame({"a": node[held], "b": node[root[held]]})


def near_duplicates(docs: DataFrame, least: float = 0.8, tile: int = 500) -> DataFrame:
    """Group the rows of ``docs(doc_id, text)`` whose fingerprints have a Jaccard
    similarity of ``least`` or more: ``doc_id, component_id``, the smallest doc_id
    that links lead to.

    Fingerprints are partitioned by their number of signatures, and one meets only
    those of its own and the next part. Of each, the rarest signatures are looked
    up: so many that two similar ones must share one. Those that meet are compared,
    unless their sizes rule it out or they are linked already. A signature with more
    than ``tile`` fingerprints is split into tiles, and each pair of tiles is a
    bucket of its own. Equal fingerprints are compared once.

    Texts without words are equal to each other. Rows without a doc_id take part; a
    component of such rows alone has a null id. An empty table gives no rows.
    """
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda text: signatures(text).tobytes())

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    signed = stored(docs.select(F.col("doc_id").cast("long"), F.pandas_udf(sign, "binary")(text).alias("signed")), "spotsigs")
    sets = signed.groupBy("signed").agg(F.min("doc_id").alias("first"))
    sets = stored(sets.select("*", (F.octet_length("signed") / 4).cast("int").alias("size"), F.monotonically_increasing_id().alias("node")), "spotsigs-sets")
    longest = sets.agg(F.max("size")).first()[0] or 0
    spots = sets.where("size > 0").select("node", "size", F.explode(F.expr("transform(sequence(0, size - 1), i -> substring(signed, 4 * i + 1, 4))")).alias("spot"))
    rarity = spots.join(spots.groupBy("spot").count(), "spot")
    order = Window.partitionBy("node").orderBy("count", "spot")  # one document's signatures
    shared = F.ceil(F.col("size") * least - 1e-9)
    probes = rarity.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= F.col("size") - shared + 1)
    starts = F.array(*map(F.lit, length_parts(least, longest)))
    part = F.size(F.filter(starts, lambda s: s <= F.col("size")))
    met = probes.select("node", "spot", F.explode(F.array(part, part - 1)).alias("part"))
    key = ["spot", "part"]
    groups = met.groupBy(*key).agg(F.count("*").alias("sets")).where("sets > 1").select(*key, F.ceil(F.col("sets") / tile).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    dealt = (
        met.join(groups, key).select(*key, "node", own.alias("tile"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
        .select(*key, F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "node").join(sets.drop("first"), "node")
    )
    edges = dealt.groupBy(*key, "low", "high").applyInPandas(lambda cell: _first_of(cell, least), "a long, b long")
    named = sets.join(connected_components(edges), "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = named.groupBy("root").agg(F.min("first").alias("component_id"))
    return signed.join(named.join(names, "root").select("signed", "component_id"), "signed").select("doc_id", "component_id")
