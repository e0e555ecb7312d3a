from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import no_documents, odd_documents
from tradeflow.llm import packing
from tradeflow.llm.token_ids import TextEncoder, tokenizer_path


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    return tokenizer


def test_remembered_words_give_the_tokenizers_own_ids(spark, tokenizer):
    texts = [r.text or "" for r in odd_documents(spark).select("text").collect()]
    texts += ["a  b", " a", "a ", "x \n y", "don't  stop", "a  b", "1 2,3 .4", "\t\t a", "a\x1c b \x85 c"]
    texts += ["one <|endoftext|> two", "one<|endoftext|>two\nthree", "a  <|endoftext|>  b <|endoftext|", "Zoë naïve İI ſtraße", "word's WORD I'll", "\u0120a  \u0120"]
    for cached in (5, 100_000):
        encoder = TextEncoder(tokenizer_path(), cached)
        for _ in range(2):
            for text, ids in zip(texts, encoder.encode(texts)):
                assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_words_of_letters_skip_the_steps_before_merging(tokenizer):
    encoder = TextEncoder(tokenizer_path())
    encoder._ids._tokenizer = None  # only the model's merges remain
    text = "Zoë überall straße naïve plain Ācēī"
    assert encoder.encode([text])[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_every_id_lies_in_exactly_one_piece(spark, tokenizer):
    docs = odd_documents(spark)
    pieces = packing.pack(docs.coalesce(2), tokenizer_path(), end_id=1, capacity=64, group_tokens=3000).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) // 4 > 0
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id, p.doc_tokens].append(p)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(p.length for p in pieces)
    expected = [tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1] for r in docs.collect()]
    assert total == sum(map(len, expected))
    known = {r.doc_id: e for r, e in zip(docs.collect(), expected) if r.doc_id is not None}
    for (doc_id, tokens), parts in documents.items():
        if doc_id is not None:
            assert tokens == len(known[doc_id])
            for p in parts:
                assert np.frombuffer(p.ids, "<u4").tolist() == known[doc_id][p.start : p.start + p.length]
    assert len(sequences) * 64 - total < 64 * (total // 3000 + 4)
    assert packing.pack(no_documents(spark), tokenizer_path()).count() == 0


def test_costs_are_even_and_sequences_full():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 1000, 2000).tolist()
    placed = packing.balance(lengths, 2048, 1 / 4096)
    used, cost = defaultdict(int), defaultdict(float)
    for _, _, length, to in placed:
        used[to] += length
        cost[to] += packing.attention_cost(length, 1 / 4096)
    assert len(used) == -(-sum(lengths) // 2048) and max(used.values()) <= 2048
    # First-fit decreasing, which puts documents of like length together.
    room, first_fit = [], []
    for length in sorted(lengths, reverse=True):
        to = next((i for i, r in enumerate(room) if r >= length), len(room))
        if to == len(room):
            room.append(2048)
            first_fit.append(0.0)
        room[to] -= length
        first_fit[to] += packing.attention_cost(length, 1 / 4096)
    assert len(used) <= len(room)
    assert np.std(list(cost.values())) < 0.8 * np.std(first_fit)
