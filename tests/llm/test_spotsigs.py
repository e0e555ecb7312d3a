import random
from hashlib import sha256

from tests.llm.corpus import DOCS, no_documents, odd_documents, sentence
from tradeflow.llm import spotsigs


def test_signatures_follow_anchors():
    a = spotsigs.signatures("The quick fox saw the old dog")
    assert len(a) == 2
    assert a.tolist() == spotsigs.signatures("the QUICK fox, saw; the old dog!").tolist()
    assert spotsigs.signatures("").size == 0 and spotsigs.signatures("some common words").size == 3


def test_likeness_is_jaccard_and_prunes_by_size():
    a, b = spotsigs.signatures("one two three four"), spotsigs.signatures("one two three five")
    assert spotsigs.likeness(a, b) == 2 / 6 and spotsigs.likeness(a, b, 0.5) == 0
    assert spotsigs.likeness(a, a) == 1 == spotsigs.likeness(a[:0], a[:0]) and spotsigs.likeness(a, a[:0]) == 0


def test_every_row_meets_its_successor(spark):
    docs = odd_documents(spark)
    ids = {}
    for r in docs.where("doc_id is not null").collect():
        ids.setdefault(r.doc_id, []).append(r.text or "")
    order = sorted(ids)
    for buckets in (1, 3, 50):
        found = spotsigs.compare_with_next(docs, buckets).collect()
        assert len(found) == docs.count()
        for r in found:
            if r.doc_id is None or len(ids[r.doc_id]) > 1:
                continue
            place = order.index(r.doc_id) + 1
            if place == len(order):
                continue  # the first row has no id
            text, after = ids[r.doc_id][0], ids[order[place]][0]
            edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
            assert r.edited_sha256 == sha256(edited.encode()).hexdigest() and r.n_chars == len(text)
            assert r.near_next == spotsigs.likeness(spotsigs.signatures(text), spotsigs.signatures(after))


def test_last_meets_first_and_a_sole_row_itself(spark):
    rows = [(4, "the cat sat", "s", 1), (9, "the dog ran off", "s", 1)]
    found = {r.doc_id: r for r in spotsigs.compare_with_next(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[9].edited_sha256 == sha256(b"the dog the cat").hexdigest()
    sole = spotsigs.compare_with_next(spark.createDataFrame(rows[:1], DOCS)).collect()
    assert len(sole) == 1 and sole[0].near_next == 1
    assert spotsigs.compare_with_next(no_documents(spark)).count() == 0


def test_join_equals_all_pairs(spark):
    rng, rows = random.Random(9), []
    for _ in range(14):
        words = sentence(rng, rng.choice([12, 60, 200])).split()
        for _ in range(8):
            rows.append((len(rows) * 11 % 997, " ".join(words), "s", 0))
            for _ in range(max(1, len(words) // 25)):
                words[rng.randrange(len(words))] = rng.choice(["the", "new", "word"])
    docs = odd_documents(spark, rows)
    signed = {r[0]: spotsigs.signatures(r[1]) for r in rows}
    for least, tile in ((0.8, 500), (0.5, 4)):
        root = {i: i for i in signed}
        for a in signed:
            for b in signed:
                if a < b and root[a] != root[b] and spotsigs.likeness(signed[a], signed[b]) >= least:
                    low, high = sorted((root[a], root[b]))
                    root = {i: low if r == high else r for i, r in root.items()}
        found = spotsigs.near_duplicates(docs, least, tile).collect()
        assert len(found) == docs.count() and {r.doc_id: r.component_id for r in found} == root
        assert 14 <= len(set(root.values())) < len(root)


def test_join_takes_odd_rows_and_none(spark):
    odd = odd_documents(spark)
    found = spotsigs.near_duplicates(odd).collect()
    assert len(found) == odd.count() and {r.component_id for r in found if r.doc_id in (0, 1, 2, 3)} == {0}
    assert spotsigs.near_duplicates(no_documents(spark)).count() == 0


def test_parts_reach_as_far_as_likeness():
    for least in (0.3, 0.5, 0.8, 0.9):
        starts = spotsigs.length_parts(least, 300)
        part = lambda size: sum(s <= size for s in starts)
        assert all(part(b) - part(a) <= 1 for b in range(1, 300) for a in range(1, b + 1) if a >= least * b)
