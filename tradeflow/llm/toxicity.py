"""Toxicity of documents, scored window by window by a small recurrent net.

A word's input is the vector of the word itself, if it is in the vocabulary,
plus the mean vector of its character trigrams. A gated recurrent unit reads
each window of words in both directions, attention pools its states, and the
worst window decides on the document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.recurrent import Adam, gru, gru_backward, sigmoid
from tradeflow.llm.samples import labelled_sample

WINDOW, STRIDE = 32, 24
_VECTOR, _STATE, _TRIGRAMS = 12, 8, 1 << 12
_WORD = re.compile(r"\w+")


def _trigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Trigram codes of all words in a row, and where each word's begin."""
    data = [b"<%b>" % (w.encode("utf-8", "replace") or b" ") for w in words]
    sizes = np.fromiter(map(len, data), np.int64, len(data))
    b = np.frombuffer(b"".join(data), np.uint8).astype(np.uint32)
    code = (b[:-2] * 7919 + b[1:-1] * 104729 + b[2:] * 1299709) % _TRIGRAMS
    ends = np.cumsum(sizes)
    inside = np.ones(len(code) + 2, dtype=bool)
    inside[ends - 1] = inside[ends - 2] = False
    return code[inside[:-2]], np.r_[0, np.cumsum(sizes - 2)[:-1]]


def windows_of(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows that cover documents of ``counts`` words laid end to
    end: first word and length of each, and each document's first window. A
    document without words has one empty window."""
    each = np.maximum(0, -(-(counts - WINDOW) // STRIDE)) + 1
    first = np.r_[0, np.cumsum(each)[:-1]]
    within = (np.arange(each.sum()) - np.repeat(first, each)) * STRIDE
    return np.repeat(np.cumsum(counts) - counts, each) + within, np.minimum(WINDOW, np.repeat(counts, each) - within), first


class ToxicityModel:
    def __init__(self, vocabulary: dict[str, int], seed: int = 5):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.vocabulary = vocabulary  # from 1; row 0 is for all other words
        self.weights = {
            "word": rng.standard_normal((len(vocabulary) + 1, _VECTOR)).astype(np.float32) * 0.3,
            "char": rng.standard_normal((_TRIGRAMS, _VECTOR)).astype(np.float32) * 0.3,
            "in": normal(_VECTOR, 6 * _STATE), "bias": np.zeros(6 * _STATE, np.float32),
            "ahead": normal(_STATE, 3 * _STATE), "back": normal(_STATE, 3 * _STATE),
            "focus": np.zeros(2 * _STATE, np.float32), "out": normal(2 * _STATE), "level": np.full(1, -1, np.float32),
        }
        self.weights["word"][0] = 0
        self.slope, self.shift = 1.0, 0.0

    def _vectors(self, words: list[str]) -> tuple:
        rows = np.fromiter((self.vocabulary.get(w, 0) for w in words), np.int64, len(words))
        codes, starts = _trigrams(words)
        sizes = np.diff(np.r_[starts, len(codes)])[:, None].astype(np.float32)
        return rows, codes, starts, sizes, self.weights["word"][rows] + np.add.reduceat(self.weights["char"][codes], starts, axis=0) / sizes

    def _logits(self, gates: np.ndarray, ids: np.ndarray, sizes: np.ndarray, keep: bool = False):
        """Logit of each window. ``gates``: inputs of all gates by word."""
        w, half = self.weights, 3 * _STATE
        mask = (np.arange(ids.shape[1])[:, None] < sizes).astype(np.float32)[:, :, None]
        x = gates[ids.T]
        ahead, kept_a = gru(x[:, :, :half], mask, w["ahead"], keep)
        back, kept_b = gru(x[::-1, :, half:], mask[::-1], w["back"], keep)
        states = np.concatenate([ahead, back[::-1]], axis=2)
        weight = np.exp(np.clip(states @ w["focus"], -30, 30)) * mask[:, :, 0] + 1e-9
        weight /= weight.sum(axis=0)
        pooled = (states * weight[:, :, None]).sum(axis=0)
        return pooled @ w["out"] + w["level"][0], (mask, kept_a, kept_b, states, weight, pooled)

    def windows(self, words: list[str], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Logits of all windows of documents whose words lie end to end, with
        the windows' places as ``windows_of`` gives them."""
        starts, sizes, first = windows_of(counts)
        ids, distinct = pd.factorize(np.array([*words, ""], dtype=object))
        gates = self._vectors(list(distinct))[-1] @ self.weights["in"] + self.weights["bias"]
        found = np.empty(len(starts), np.float32)
        for at in range(0, len(starts), 1024):
            part = slice(at, at + 1024)
            places = np.minimum(starts[part, None] + np.arange(max(1, sizes[part].max())), len(words))
            found[part] = self._logits(gates, ids[places], sizes[part])[0]
        return found, starts, sizes, first

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic, by its worst window."""
        words, counts = split(texts)
        logits, _, _, first = self.windows(words, counts)
        return sigmoid(self.slope * np.maximum.reduceat(logits, first).astype(float) + self.shift)

    def learn(self, texts: list[str], labels: np.ndarray, epochs: int, seed: int = 5) -> None:
        """Fit to document labels. In every epoch each document is stood for
        by the window that now looks worst, so windows need no labels."""
        rng, w = np.random.default_rng(seed), self.weights
        words, counts = split(texts)
        padded = np.array([*words, ""], dtype=object)
        weight = np.where(labels == 1, np.sqrt((len(labels) + 1) / (labels.sum() + 1)), 1.0)
        adam = Adam(w, 0.01)
        for epoch in range(epochs):
            logits, starts, sizes, first = self.windows(words, counts)
            last = np.r_[first[1:], len(starts)]
            # Noise at first lets every window have its turn.
            noisy = logits + rng.gumbel(size=len(logits)) * max(0.0, 1 - 3 * epoch / epochs)
            worst = np.array([a + int(noisy[a:b].argmax()) for a, b in zip(first, last)])
            for at in range(0, len(texts), 128):
                if not at:
                    order = rng.permutation(len(texts))
                docs = order[at : at + 128]
                chosen = worst[docs]
                places = np.minimum(starts[chosen, None] + np.arange(WINDOW), len(words))
                ids, distinct = pd.factorize(padded[places].ravel())
                ids = ids.reshape(places.shape)
                rows, codes, _, sizes_, vectors = self._vectors(list(distinct))
                value, (mask, kept_a, kept_b, states, focus, pooled) = self._logits(vectors @ w["in"] + w["bias"], ids, sizes[chosen], keep=True)
                error = ((sigmoid(value) - labels[docs]) * weight[docs] / len(docs)).astype(np.float32)
                d_pooled = error[:, None] * w["out"]
                d_focus = focus * ((states - pooled) * d_pooled).sum(axis=2)
                d_states = focus[:, :, None] * d_pooled + d_focus[:, :, None] * w["focus"]
                dx_a, d_ahead = gru_backward(d_states[:, :, :_STATE], mask, w["ahead"], kept_a)
                dx_b, d_back = gru_backward(d_states[::-1, :, _STATE:], mask[::-1], w["back"], kept_b)
                dx = np.concatenate([dx_a, dx_b[::-1]], axis=2)
                d_gates = np.zeros((len(distinct), dx.shape[2]), np.float32)
                np.add.at(d_gates, ids.T, dx)
                d_vectors = d_gates @ w["in"].T
                d_word, d_char = np.zeros_like(w["word"]), np.zeros_like(w["char"])
                np.add.at(d_word, rows, d_vectors)
                d_word[0] = 0
                np.add.at(d_char, codes, np.repeat(d_vectors / sizes_, sizes_[:, 0].astype(int), axis=0))
                adam.step({
                    "word": d_word + 1e-4 * w["word"], "char": d_char + 1e-4 * w["char"], "in": vectors.T @ d_gates, "bias": d_gates.sum(axis=0),
                    "ahead": d_ahead, "back": d_back, "focus": (states * d_focus[:, :, None]).sum(axis=(0, 1)), "out": pooled.T @ error,
                    "level": error.sum(keepdims=True),
                })


def split(texts: list[str]) -> tuple[list[str], np.ndarray]:
    """Lower-cased words of all texts in a row, and how many each has."""
    each = [_WORD.findall(t.lower()) for t in texts]
    return [w for words in each for w in words], np.fromiter(map(len, each), np.int64, len(each))


def fit(docs: DataFrame, labels: DataFrame, limit: int = 3000, longest: int = 6000, epochs: int = 30) -> ToxicityModel:
    """Learn from at most ``limit`` documents of at most ``longest``
    characters; ``labels(doc_id, label)`` has 1 for toxic ones. The vocabulary
    is the words that at least four of them share."""
    sample = labelled_sample(docs, labels, limit, longest).toPandas()
    shared = Counter(w for t in sample["text"] for w in set(_WORD.findall(t.lower())))
    model = ToxicityModel({w: i for i, w in enumerate(sorted(w for w, n in shared.items() if n >= 4), 1)})
    if sample["label"].nunique() == 2:
        model.learn(sample["text"].tolist(), sample["label"].to_numpy(), epochs)
    return model


def score(docs: DataFrame, model: ToxicityModel, chars: int = 2_000_000) -> DataFrame:
    """``score`` and ``row`` (a struct of the input columns) for every row of
    ``docs(doc_id, text)``: the probability that the whole text is toxic.

    All overlapping windows of a text are scored. Null, empty and wordless
    texts are scored as one window without words. Repeated rows get equal
    scores; an empty table gives no rows. A model that saw only one class
    gives scores, but without meaning.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            texts = texts.fillna("")
            size = texts.str.len().cumsum() // chars
            yield pd.Series(np.concatenate([model.score(part.tolist()) for _, part in texts.groupby(size)]) if len(texts) else [], dtype=float)

    scored = F.pandas_udf(run, "double")
    return docs.select(F.struct("*").alias("row"), scored(F.col("text").cast("string")).alias("score"))
