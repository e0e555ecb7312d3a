import collections

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import DOCS, no_documents, odd_documents
from tradeflow.llm import mixing


def _docs(spark, sizes):
    rows = [(i * 100 + n, "t", s, 1) for n, (s, size) in enumerate(sizes.items()) for i in range(size)]
    return spark.createDataFrame(rows, DOCS)


@pytest.mark.parametrize("shares", [{"a": 5, "b": 3, "c": 2}, {"a": 1, "b": 1, "c": 7}, {"a": 13, "b": 29, "c": 4}])
def test_every_prefix_is_within_one_block_of_the_target(spark, shares):
    sizes, block = {"a": 400, "b": 333, "c": 90}, 4
    table = spark.createDataFrame(list(shares.items()), "source string, share long")
    rows = mixing.mix(_docs(spark, sizes), table, block=block).select("source", "slot", "position").collect()
    slots = {r.slot: r.source for r in rows}
    assert len({(r.slot, r.position) for r in rows}) == len(rows) == sum(sizes.values())
    assert sorted(slots) == list(range(len(slots)))
    # Brute force: follow the fluid schedule, in which the open sources of each
    # cycle get their blocks at an even pace.
    left = {s: -(-n // block) for s, n in sizes.items()}
    at = 0
    while any(left.values()):
        quota = {s: min(shares[s], left[s]) for s in left}
        total, done = sum(quota.values()), collections.Counter()
        for t in range(total):
            done[slots[at + t]] += 1
            assert all(abs(done[s] - quota[s] * (t + 1) / total) < 1 for s in quota)
        assert done == {s: q for s, q in quota.items() if q}
        left = {s: n - quota[s] for s, n in left.items()}
        at += total


def test_blocks_hold_one_source_and_full_rows(spark):
    rows = mixing.mix(_docs(spark, {"a": 50, "b": 21}), block=8).groupBy("slot").agg(F.count_distinct("source").alias("s"), F.count("*").alias("n")).collect()
    assert all(r.s == 1 for r in rows)
    assert sorted(r.n for r in rows if r.n < 8) == [2, 5]


def test_odd_rows_stay_as_they_are(spark):
    docs = odd_documents(spark)
    mixed = mixing.mixed_order(docs, block=2)
    assert mixed.schema == docs.schema
    assert collections.Counter(map(tuple, mixed.collect())) == collections.Counter(map(tuple, docs.collect()))
    assert mixing.mix(no_documents(spark)).count() == 0


def test_sources_without_a_weight_take_part(spark):
    shares = spark.createDataFrame([("a", 3)], "source string, share long")
    assert mixing.mix(_docs(spark, {"a": 30, "b": 5}), shares, block=2).where("source = 'b'").count() == 5


def test_small_sources_leave_a_large_one_its_weight(spark):
    sources = spark.createDataFrame([("large", 50_000), *((f"s{i:03d}", 100) for i in range(300))], "source string, n int")
    docs = sources.select("source", F.explode(F.sequence(F.lit(1), "n")))
    shares = {r.source: r.share for r in mixing.natural_shares(docs).collect()}
    weight = 50_000**0.7 / (50_000**0.7 + 300 * 100**0.7)
    assert abs(shares["large"] / sum(shares.values()) - weight) < 0.001
    assert max(shares[s] for s in shares if s != "large") - min(shares.values()) <= 1


def test_many_unequal_sources_stay_within_one_block_of_their_weights(spark):
    sizes = {f"s{i:03d}": 20 + i * i % 977 for i in range(200)}
    sources = spark.createDataFrame(list(sizes.items()), "source string, n int")
    docs = sources.select("source", F.explode(F.sequence(F.lit(1), "n")).alias("doc_id"))
    rows = mixing.mix(docs, block=2).select("source", "share", "slot").distinct().collect()
    shares = {r.source: r.share for r in rows}
    slots = [r.source for r in sorted(rows, key=lambda r: r.slot)]
    assert len(slots) == sum(-(-n // 2) for n in sizes.values())
    # All sources take part in the first cycle, or put in all they have.
    quota = {s: min(shares[s], -(-n // 2)) for s, n in sizes.items()}
    total, done = sum(quota.values()), collections.Counter()
    for t, source in enumerate(slots[:total], 1):
        done[source] += 1
        assert all(abs(done[s] - q * t / total) < 1 for s, q in quota.items())
