import random

import numpy as np
import xxhash

from tests.llm.corpus import DOCS, no_documents, odd_documents, sentence
from tradeflow.llm import simhash
from tradeflow.llm.components import connected_components


def _plain(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(nodes, linked):
    root = {n: n for n in nodes}
    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        words = sentence(rng, 200).split()
        for _ in range(6):
            texts.append(" ".join(words))
            words[rng.randrange(200)] = "changed"
    rows = [(i * 7 % 1000, t, "s", 0) for i, t in enumerate(texts)]
    docs = odd_documents(spark, rows)
    found = simhash.near_duplicates(docs).collect()
    codes = {r[0]: _plain(r[1]) for r in rows}
    expected = _components(sorted(codes), lambda a, b: (codes[a] ^ codes[b]).bit_count() <= 3)
    assert len(found) == docs.count()
    for r in found:
        assert r.fingerprint % 2**64 == codes[r.doc_id] and r.component_id == expected[r.doc_id]
    assert len(set(expected.values())) < len(rows)


def test_bit_planes_find_all_close_codes():
    rng = np.random.default_rng(7)
    base = rng.integers(0, 2**63, 12, dtype=np.int64)
    codes = base[rng.integers(0, 12, 700)]
    for _ in range(5):
        codes = codes ^ np.where(rng.random(700) < 0.5, np.int64(1) << rng.integers(0, 63, 700), 0)
    groups = np.sort(rng.integers(0, 9, 700))
    for radius in (0, 1, 2, 3, 5):
        root = simhash.linked(groups, codes, radius)
        expected = _components(range(700), lambda a, b: groups[a] == groups[b] and int(codes[a] ^ codes[b]).bit_count() <= radius)
        assert root.tolist() == [expected[i] for i in range(700)]


def test_tiles_and_chunks_lose_no_link(spark):
    rng = np.random.default_rng(2)
    codes = np.unique(np.concatenate([np.int64(5) ^ (np.int64(1) << rng.integers(0, 63, 400)) ^ (np.int64(1) << rng.integers(0, 63, 400)), rng.integers(0, 2**63, 300)]))
    table = spark.createDataFrame([(int(c),) for c in codes], "fingerprint long")
    expected = _components(codes.tolist(), lambda a, b: (a ^ b).bit_count() <= 3)
    found = {r.node: r.root for r in simhash.near_components(table, tile=16, chunk=50).collect()}
    assert {c: found.get(c, c) for c in codes.tolist()} == expected


def test_long_chains_are_one_component(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1001), (7, 7), (5, 4)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {**{i: 0 for i in range(1, 301)}, 1001: 1000}


def test_one_row_of_each_group_stays(spark):
    text = sentence(random.Random(1), 400)
    rows = [(5, text, "a", 1), (3, text, "b", 1), (3, "other words altogether", "c", 1), (None, text, "d", 1), (9, None, "e", 1), (None, "", "f", 1), (8, "alone here", None, 1), (8, "alone here", None, 1)]
    docs = spark.createDataFrame(rows, DOCS)
    assert {(r.doc_id, r.source) for r in simhash.keep_one(docs).collect()} == {(3, "b"), (3, "c"), (9, "e"), (8, None)}
    assert simhash.keep_one(docs).count() == 4
    odd = odd_documents(spark)
    assert simhash.keep_one(odd).schema == odd.schema


def test_nulls_blanks_and_no_rows(spark):
    found = {r.doc_id: r for r in simhash.near_duplicates(odd_documents(spark)).where("doc_id < 4").collect()}
    assert all(r.fingerprint == 0 and r.component_id == 0 for r in found.values())
    assert simhash.near_duplicates(no_documents(spark)).count() == 0
    assert simhash.keep_one(no_documents(spark)).count() == 0
