import math
import random
import re
from hashlib import sha256
from zlib import crc32

from pyspark.sql import functions as F

from tests.llm.corpus import no_documents, odd_documents, sentence
from tradeflow.llm import importance
from tradeflow.llm.ranking import numbered


def _features(text, longest):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
    return len(words), [" ".join(words[i : i + m]) for m in range(1, longest + 1) for i in range(len(words) - m + 1)]


def _brute(docs, target, percent, least, longest, buckets):
    """The definition, feature by feature."""
    bucket = lambda f: crc32(f.encode()) % buckets
    s, t = [0] * buckets, [0] * buckets
    for counts, texts in ((s, [d[1] for d in docs]), (t, target)):
        for text in texts:
            for f in _features(text, longest)[1]:
                counts[bucket(f)] += 1
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t)]
    rows = []
    for doc_id, text in docs:
        n, found = _features(text, longest)
        weight = sum(gain[bucket(f)] for f in found)
        h = int(sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n])
    long = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for i, r in enumerate(long[: len(long) * percent // 100]):
        r[4] = i + 1
    return sorted((tuple(r[:5]) for r in rows), key=str)


def test_draw_matches_brute_force(spark):
    rng = random.Random(2)
    docs = [(i * 37 % 1009, sentence(rng, rng.randint(0, 60)) + rng.choice(["", " É1 ünder_score", "\x00A\x7fb"])) for i in range(400)]
    target = [sentence(rng, 30).upper() for _ in range(20)] + [None, ""]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(7)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for percent, least, longest, buckets in ((10, 20, 1, 10_000), (33, 5, 3, 500)):
        found = importance.resample(table, wanted, percent, least, longest, buckets).collect()
        assert sorted((tuple(r) for r in found), key=str) == _brute(docs, target, percent, least, longest, buckets)


def test_draw_favours_the_target(spark):
    rng = random.Random(8)
    docs = spark.createDataFrame([(i, " ".join(rng.choices(["wine", "cheese"] if i % 4 == 0 else ["steel", "iron"], k=40))) for i in range(400)], "doc_id long, text string")
    target = spark.createDataFrame([("wine and cheese",)], "text string")
    drawn = importance.resample(docs, target, 20).where("rank is not null")
    assert drawn.count() == 80 and drawn.where("doc_id % 4 <> 0").count() == 0


def test_odd_rows_and_no_rows(spark):
    odd = odd_documents(spark)
    docs = [(r.doc_id, r.text) for r in odd.collect()]
    none = no_documents(spark)
    found = sorted((tuple(r) for r in importance.resample(odd, none).collect()), key=str)
    expected = _brute(docs, [], 10, 20, 1, 10_000)
    assert [r[:4] for r in found] == [r[:4] for r in expected]
    assert sorted(r[4] for r in found if r[4]) == sorted(r[4] for r in expected if r[4])
    assert importance.resample(none, odd).count() == 0


def test_places_follow_the_order(spark):
    rng = random.Random(4)
    rows = [(rng.choice([None, 1, 2, 3]), rng.randint(0, 10**6)) for _ in range(3000)]
    found = numbered(spark.createDataFrame(rows, "a int, b long").repartition(9), [F.desc("a"), F.col("b")]).orderBy("place").collect()
    assert [r.place for r in found] == list(range(1, 3001))
    assert [(r.a, r.b) for r in found] == sorted(rows, key=lambda r: (-(r[0] or 0), r[1]))
