"""Held-out accuracy of the fitted models, on made-up texts and labels."""

import random

import numpy as np
import pytest

from tests.llm.corpus import DOCS, no_documents, odd_documents, sentence
from tradeflow.llm import quality, recurrent, toxicity

INSULTS = ["blarg", "snorfle", "gronk"]  # invented words that stand for insults


def _toxic(rng):
    words = sentence(rng, rng.randint(20, 200)).split()
    bad = rng.random() < 0.3
    for _ in range(3 * bad):
        words[rng.randrange(len(words))] = rng.choice(INSULTS)
    return " ".join(words), int(bad)


def _poor(rng):
    bad = rng.random() < 0.3
    lines = [sentence(rng, rng.randint(5, 40)).capitalize() + "." for _ in range(rng.randint(1, 8))]
    if bad:
        lines = [rng.choice([line.split()[0] + " | " * 9, "word " * 30, line.upper() + "!!! $$$"]) for line in lines]
    return "\n".join(lines), int(not bad)


@pytest.mark.parametrize("module, make", [(toxicity, _toxic), (quality, _poor)])
def test_held_out_accuracy_and_odd_rows(spark, module, make):
    rng = random.Random(2)
    made = [make(rng) for _ in range(700)]
    docs = spark.createDataFrame([(i, t, "s", 0) for i, (t, _) in enumerate(made)], DOCS)
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(made) if i < 500] + [(None, 1), (3, None), (10_000, 0)], "doc_id long, label int")
    model = module.fit(docs, labels)
    scores = {r.doc_id: r.score for r in module.score(docs, model).select("row.doc_id", "score").collect()}
    assert np.mean([(scores[i] >= 0.5) == made[i][1] for i in range(500, 700)]) > 0.95
    odd = odd_documents(spark)
    found = module.score(odd, model)
    assert found.count() == odd.count() and found.where("score is null or score < 0 or score > 1").count() == 0
    assert module.score(no_documents(spark), module.fit(no_documents(spark), labels)).count() == 0


def test_a_single_insult_in_a_long_text_counts(spark):
    rng = random.Random(3)
    made = [_toxic(rng) for _ in range(600)]
    docs = spark.createDataFrame([(i, t, "s", 0) for i, (t, _) in enumerate(made)], DOCS)
    model = toxicity.fit(docs, spark.createDataFrame([(i, y) for i, (_, y) in enumerate(made)], "doc_id long, label int"))
    clean = sentence(rng, 5000)
    assert model.score([clean + " gronk gronk snorfle", clean]).round().tolist() == [1, 0]


def test_insults_of_few_documents_are_learnt(spark):
    rng = random.Random(7)
    made = [_toxic(rng) for _ in range(400)]
    made += [(f"{sentence(rng, 60)} zwurbel {sentence(rng, 30)}", 1) for _ in range(4)]  # an invented insult of a rarer language
    docs = spark.createDataFrame([(i, t, "s", 0) for i, (t, _) in enumerate(made)], DOCS)
    model = toxicity.fit(docs, spark.createDataFrame([(i, y) for i, (_, y) in enumerate(made)], "doc_id long, label int"))
    assert "zwurbel" in model.vocabulary
    assert model.score([f"{sentence(rng, 40)} zwurbel {sentence(rng, 40)}" for _ in range(20)]).round().mean() > 0.8


def test_windows_cover_every_word():
    counts = np.array([0, 1, 31, 32, 33, 56, 57, 500])
    starts, sizes, first = toxicity.windows_of(counts)
    base = np.cumsum(counts) - counts
    for i, (a, b) in enumerate(zip(first, [*first[1:], len(starts)])):
        covered = {w for s, n in zip(starts[a:b], sizes[a:b]) for w in range(s, s + n)}
        assert covered == set(range(base[i], base[i] + counts[i]))


def test_chain_marginals_match_enumeration():
    model = quality.QualityModel(np.random.default_rng(0).random((20, 3)))
    model.weights["chain"][0] = 0.7
    emissions, counts = np.random.default_rng(1).normal(size=9), np.array([1, 5, 3])
    good, same = model.marginals(emissions, counts)
    at = 0
    for n in counts:
        total, one, equal = 0.0, np.zeros(n), np.zeros(n)
        for labels in np.ndindex(*[2] * n):
            y = np.array(labels)
            weight = np.exp(emissions[at : at + n] @ y + 0.7 * (2 * (y[1:] == y[:-1]) - 1).sum())
            total, one = total + weight, one + weight * y
            equal[1:] += weight * (y[1:] == y[:-1])
        np.testing.assert_allclose(good[at : at + n], one / total, rtol=1e-9)
        np.testing.assert_allclose(same[at + 1 : at + n], equal[1:] / total, rtol=1e-9)
        at += n


@pytest.mark.parametrize("forward, backward, gates", [(recurrent.gru, recurrent.gru_backward, 3), (recurrent.lstm, recurrent.lstm_backward, 4)])
def test_gradients_match_differences(forward, backward, gates):
    rng = np.random.default_rng(3)
    x, u, d = rng.normal(size=(5, 3, 2 * gates)), rng.normal(size=(2, 2 * gates)), rng.normal(size=(5, 3, 2))
    mask = (np.arange(5)[:, None] < [5, 2, 0]).astype(float)[:, :, None]
    dx, du = backward(d, mask, u, forward(x, mask, u, keep=True)[1])
    for array, grad in ((x, dx), (u, du)):
        for at in np.ndindex(array.shape):
            old, values = array[at], []
            for step in (1e-5, -1e-5):
                array[at] = old + step
                values.append((forward(x, mask, u)[0] * d).sum())
            array[at] = old
            assert abs((values[0] - values[1]) / 2e-5 - grad[at]) < 1e-7
