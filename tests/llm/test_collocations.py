import random
import re
from collections import Counter

import numpy as np

from tests.llm.corpus import no_documents, odd_documents
from tradeflow.llm import collocations as co


def _brute(rows, longest, least, absorbed, most):
    """The definition, phrase by phrase, in whole numbers."""
    seen, words = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^ \t]+", piece)
            words[lang] += len(found)
            for m in range(1, longest + 1):
                seen.setdefault(lang, Counter()).update(tuple(found[i : i + m]) for i in range(len(found) - m + 1))
    out = []
    for lang, f in seen.items():
        frequent = [p for p, a in f.items() if len(p) > 1 and a >= least]
        scored = []
        for p in frequent:
            inside = lambda q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
            if any(inside(q) and 100 * f[q] >= absorbed * f[p] for q in frequent):
                continue
            score, k = min((10**6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:most])]
    return sorted(out)


def _texts(seed, count):
    rng = random.Random(seed)
    vocabulary = ["new", "York", "The", "of", "naïve", "x\x00y", "é b", "\U0001F600", *"abcdefgh"]
    text = lambda: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\t", " ", ". ", ",", "\r\n", "!"]) for _ in range(rng.randint(0, 60)))
    return [(rng.choice(["en", "en", "en", "de", None, ""]), text() + "new york city " * rng.randint(0, 3)) for _ in range(count)]


def test_phrases_match_brute_force(spark):
    rows = _texts(3, 300) + [("de", None), ("de", ""), ("en", "a b " * 2000)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    for longest, least, absorbed, most in ((3, 10, 50, 2000), (4, 5, 70, 7), (2, 3, 50, 40)):
        found = sorted(tuple(r) for r in co.collocations(docs, longest, least, absorbed, most).collect())
        assert found == _brute(rows, longest, least, absorbed, most) != []


def test_many_routes_and_stretches_lose_nothing(spark):
    rows = _texts(5, 120)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    whole = co.phrase_counts(docs, 3, 4)
    parted = co.route_suffixes(docs, 3, 40, held_tokens=50).groupBy("lang", "route").applyInPandas(lambda g: co._count_route(g, 3, 4), whole.schema)
    total = lambda t: Counter({k: sum(r.n for r in g) for k, g in _by_phrase(t).items()})
    assert total(whole) == total(parted)


def _by_phrase(table):
    out = {}
    for r in table.collect():
        out.setdefault((r.lang, tuple(r.words)), []).append(r)
    return out


def test_sorted_parts_have_their_totals():
    rng = np.random.default_rng(1)
    for least in (1, 3, 20):
        words = rng.zipf(1.6, (3000, 3)).clip(max=40)
        words[rng.random(3000) < 0.3, 2] = -1
        words[rng.random(3000) < 0.1, 1:] = -1
        counts = rng.integers(1, 5, 3000)
        expected = Counter()
        for row, n in zip(words.tolist(), counts.tolist()):
            expected[tuple(row)] += n
        found, totals = co.frequent_suffixes(words, counts, least)
        assert len(found) == len(set(map(tuple, words[found].tolist())))
        assert dict(zip(map(tuple, words[found].tolist()), totals.tolist())) == {k: n for k, n in expected.items() if n >= least}
    assert len(co.frequent_suffixes(np.empty((0, 3), int), np.empty(0, int), 1)[0]) == 0


def test_scores_of_large_counts_are_exact(spark, monkeypatch):
    a, l, r = 3 * 10**12 + 1, 3 * 10**12 + 7, 10**13 + 3
    rows = [("en", ["x", "y"], a), ("en", ["x"], l), ("en", ["y"], r), ("en", [], 10**14)]
    monkeypatch.setattr(co, "phrase_counts", lambda *_: spark.createDataFrame(rows, "lang string, words array<string>, n long"))
    assert co.collocations(None).first().score == 10**6 * a * a // (l * r)


def test_odd_rows_and_no_rows(spark):
    odd = odd_documents(spark).withColumnRenamed("source", "lang")
    rows = [(r.lang, r.text) for r in odd.collect()]
    assert sorted(tuple(r) for r in co.collocations(odd, least=3).collect()) == _brute(rows, 3, 3, 50, 2000) != []
    assert co.collocations(no_documents(spark).withColumnRenamed("source", "lang")).count() == 0
