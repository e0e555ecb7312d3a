"""Digests that the corpus jobs return, against plain Python over the same table."""

import os
import re
from array import array
from hashlib import sha256
from zlib import crc32

import pytest

from tests.llm.test_simhash import _plain
from tradeflow.llm import jobs
from tradeflow.llm.token_ids import tokenizer_path


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    return {d: tokenizer.encode(t, add_special_tokens=False).ids for d, t in texts.items()}


def _digest(numbers):
    return crc32(array("I", numbers).tobytes())


def test_checksums_of_packed_pieces(spark, tables, ids):
    covered = dict.fromkeys(ids, 0)
    for p in jobs.packed_sequences(spark, tables).orderBy("doc_id", "start").collect():
        whole = ids[p.doc_id] + [1]
        assert (p.start, p.doc_tokens) == (covered[p.doc_id], len(whole))
        assert p.ids_crc32 == _digest(whole[p.start : p.start + p.length])
        covered[p.doc_id] += p.length
    assert covered == {d: len(i) + 1 for d, i in ids.items()}


def test_checksums_of_stored_records(spark, tables, ids):
    start, expected = 0, []
    for doc_id in sorted(ids):
        expected.append((doc_id, start, len(ids[doc_id]) + 1, _digest(ids[doc_id] + [2])))
        start += len(ids[doc_id]) + 1
    assert [tuple(r) for r in jobs.stored_token_records(spark, tables).orderBy("doc_id").collect()] == expected


def test_fingerprints_in_hexadecimal(spark, tables, texts):
    found = jobs.near_duplicate_documents(spark, tables).collect()
    assert {r.doc_id: r.fingerprint for r in found} == {d: f"{_plain(t):016x}" for d, t in texts.items()}


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


FORMATS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(d := re.sub("[^0-9]", "", s)) <= 19 and _luhn(d)),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(re.sub("[^0-9]", "", s)) <= 15),
]


def test_digests_of_personal_data(spark, tables, texts):
    seen = 0
    for r in jobs.personal_data_spans(spark, tables).collect():
        spans = sorted((m.start(), k, m.end()) for k, (_, pattern, holds) in enumerate(FORMATS) for m in re.finditer(pattern, texts[r.doc_id]) if holds(m[0]))
        spelled = ",".join(f"{FORMATS[k][0]}:{start}:{end}" for start, k, end in spans)
        assert r.base_sha256 == sha256(spelled.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == i for _, k, _ in spans) for i in range(4)]
        assert set(filter(None, spelled.split(","))) <= set(r.spans.split(","))
        seen += len(spans)
    assert seen > 0


@pytest.mark.parametrize("job, folds, held", [(jobs.quality_scores, 3, 1), (jobs.toxicity_scores, 5, 0)])
def test_held_out_documents(spark, tables, texts, job, folds, held):
    found = job(spark, tables).collect()
    assert {r.doc_id: r.held_out for r in found} == {d: crc32(str(d).encode()) % folds == held for d in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)


def test_edited_texts(spark, tables, texts):
    order = sorted(texts)
    for r in jobs.document_fingerprints(spark, tables).collect():
        own, following = texts[r.doc_id], texts[order[(order.index(r.doc_id) + 1) % len(order)]]
        half = len(own) // 2
        assert r.n_chars == len(own) and r.edited_sha256 == sha256((own[: len(own) - half] + following[:half]).encode()).hexdigest()
