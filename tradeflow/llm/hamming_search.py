"""Exact nearest neighbours of binary codes by multi-index hashing."""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.llm.storage import stored

BITS = 64


def sign_codes(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id, code``: bit i of a 64-bit code is set if the coordinates i, i + 64,
    ... of the vector add up to more than 0. Missing coordinates count as 0, so
    a null or empty vector has code 0."""
    v = F.coalesce(F.col(vector_column), F.array().cast("array<double>"))
    size = F.greatest(F.size(v) - 1, F.lit(0))
    total = lambda i: F.aggregate(F.sequence(i, F.greatest(i, size), F.lit(BITS)), F.lit(0.0), lambda a, j: a + F.coalesce(F.get(v, j).cast("double"), F.lit(0.0)))
    code = F.lit(0).cast("long")
    bits = F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda i: F.when(total(i) > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    return vectors.select(F.col(id_column).cast("long").alias("id"), F.aggregate(bits, code, lambda a, b: a.bitwiseOR(b)).alias("code"))


def _segments(code: Column, count: int) -> list[Column]:
    cuts = [BITS * i // count for i in range(count + 1)]
    return [F.shiftrightunsigned(code, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(cuts, cuts[1:])]


def _flips(bits: int, weight: int) -> Column:
    """All numbers of ``bits`` binary digits of which ``weight`` are 1."""
    masks = (sum(1 << b for b in chosen) for chosen in combinations(range(bits), weight))
    return F.split(F.lit(",".join(map(str, masks))), ",").cast("array<long>")


def _first(df: DataFrame, keys: list[str], order: list[str], count: int) -> DataFrame:
    ranked = df.withColumn("nth", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where(F.col("nth") <= count).drop("nth")


def nearest(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` codes nearest to each query: ``query_id, rank, id, distance``.

    ``codes`` and ``queries`` have ``id`` and ``code`` (64 bits). A query isn't
    its own neighbour; equal distances rank by id. Codes are cut into segments
    about as long as the logarithm of their number. In round r all segments are
    looked up with r bits flipped. A code within m * (r + 1) - 1 bits has one of
    its m segments within r bits, so a query is done once its k-th verified
    distance is that small; the others go on to the next round. The result is
    exact, and complete unless there are fewer than ``k`` other codes.

    Equal codes are searched once and keep their smallest ids, so a code that
    a third of all rows share costs no more than others. Rows with a null id or
    code are left out; repeated ids count as one; an empty table gives no rows.
    """
    codes, queries = (t.select("id", "code").dropna().distinct() for t in (codes, queries))
    wanted = k + 1  # the query itself may be among them
    held = _first(codes, ["code"], ["id"], wanted).groupBy("code").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    held = stored(held, "codes-held")
    count = max(2, round(BITS / max(4, math.log2(held.count() + 1))))
    longest = -(-BITS // count)
    index = held.select("code", F.size("ids").alias("size"), F.element_at("ids", 1).alias("first"))
    index = stored(index.select("*", F.posexplode(F.array(*_segments(F.col("code"), count))).alias("segment", "value")), "codes-index")
    open_ = queries.select(F.col("code").alias("query")).distinct()
    found: DataFrame | None = None
    for radius in range(longest + 1):
        probes = (
            open_.select("query", F.posexplode(F.array(*_segments(F.col("query"), count))).alias("segment", "own"))
            .select("query", "segment", F.explode(_flips(longest, radius)).alias("flip"), "own")
            .select("query", "segment", F.col("own").bitwiseXOR(F.col("flip")).alias("value"))
        )
        # Flipping multiplies the probes, which Spark doesn't foresee: they are never broadcast.
        met = probes.join(index.hint("merge"), ["segment", "value"]).select("query", "code", "size", "first").distinct()
        met = met.withColumn("distance", F.bit_count(F.col("query").bitwiseXOR(F.col("code"))))
        met = _first(met, ["query"], ["distance", "first"], wanted)
        found = stored(met if found is None else found.unionByName(met).distinct(), "codes-found")
        covered = count * (radius + 1) - 1
        done = found.where(F.col("distance") <= covered).groupBy("query").agg(F.sum("size").alias("n")).where(F.col("n") >= wanted)
        open_ = stored(open_.join(done, "query", "left_anti"), "codes-open")
        if covered >= BITS or open_.isEmpty():
            break
    best = _first(found, ["query"], ["distance", "first"], wanted).join(held, "code").select("query", "distance", F.explode("ids").alias("id"))
    best = _first(best, ["query"], ["distance", "id"], wanted)
    pairs = queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).join(best, "query").where("id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return pairs.select("query_id", rank.alias("rank"), "id", "distance").where(F.col("rank") <= k)
