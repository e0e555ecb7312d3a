"""Document quality from good and bad lines.

A linear-chain conditional random field with two states reads a document line
by line. What it sees of a line are binned measures of the line itself and of
its two neighbours; the chain makes a line's label depend on the next one's.
The lines' probabilities of being good, weighted by length, give the
document's score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.recurrent import Adam, sigmoid
from tradeflow.llm.samples import labelled_sample

BINS = 12
_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\x0b\x0c", b".,;:?'\"()-", b"|", b"!", b"#$%&*+/<=>@[\\]^_`{}~"]
_KIND = np.zeros(256, np.uint8)
for _i, _chars in enumerate(_KINDS, 1):
    _KIND[list(_chars)] = _i


def line_measures(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Measures of every line of every text (lines by measures; the first is
    the length in bytes) and the number of lines of each text. A text without
    characters has one empty line."""
    counts = np.fromiter((t.count("\n") + 1 for t in texts), np.int64, len(texts))
    data = np.frombuffer(("\n".join(texts) + "\n").encode("utf-8", "replace"), np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.r_[0, ends[:-1] + 1]
    size = (ends - starts).astype(np.float32)
    kind = _KIND[data]
    shares = [np.add.reduceat((kind == k).view(np.uint8), starts, dtype=np.int64) / np.maximum(size, 1) for k in range(1, len(_KINDS) + 1)]
    words = []
    for text in texts:
        lines = text.split("\n")
        seen = Counter(lines)
        for line in lines:
            w = line.split()
            distinct = len(set(w))
            # Long lines repeat common words anyway, so repetition is on a log scale.
            words.append((len(w), np.log1p(distinct) / np.log1p(len(w)) if w else 1.0, len(line) / max(1, len(w)), seen[line] if w else 1))
    return np.column_stack([size, *shares, np.array(words, dtype=np.float32)]).astype(np.float32), counts


class QualityModel:
    """``weights['emit']`` has a value for each neighbour (previous, own,
    next), measure and bin; it speaks for the state good. ``weights['chain']``
    favours equal labels on neighbouring lines, per step."""

    def __init__(self, measures: np.ndarray):
        inner = np.linspace(0, 1, BINS + 1)[1:-1]
        self.edges = [np.unique(np.quantile(column, inner)) for column in measures.T]
        # One more bin beyond the documents' own lines stands for "no neighbour".
        self.weights = {"emit": np.zeros((3, len(self.edges), BINS + 1)), "level": np.zeros(1), "chain": np.zeros(1)}

    def bins(self, measures: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Bin numbers, lines by neighbour by measure."""
        own = np.column_stack([np.searchsorted(e, c, side="left") for e, c in zip(self.edges, measures.T)])
        last = np.cumsum(counts) - 1
        first = last - counts + 1
        before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
        before[first] = BINS
        after[last] = BINS
        return np.stack([before, own, after], axis=1)

    def _emissions(self, bins: np.ndarray) -> np.ndarray:
        near, measure = np.ogrid[:3, : len(self.edges)]
        return self.weights["emit"][near, measure, bins].sum(axis=(1, 2)) + self.weights["level"][0]

    def marginals(self, emissions: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over all documents at once: each line's probability
        of being good, and that of the same label as the line before."""
        order = np.argsort(-counts, kind="stable")
        first, active = (np.cumsum(counts) - counts)[order], counts[order]
        c = self.weights["chain"][0]

        def passed(x: np.ndarray) -> np.ndarray:
            """Log odds of good sent over one step from log odds x."""
            return np.logaddexp(x + c, -c) - np.logaddexp(x - c, c)

        ahead, back = np.zeros(len(emissions)), np.zeros(len(emissions))  # messages into a line
        steps = int(counts.max())
        alive = np.searchsorted(-active, -np.arange(steps), side="left")  # documents longer than t
        for t in range(1, steps):
            at = first[: alive[t]] + t
            ahead[at] = passed(ahead[at - 1] + emissions[at - 1])
        ends = first + active - 1
        for t in range(1, steps):
            at = ends[: alive[t]] - t
            back[at] = passed(back[at + 1] + emissions[at + 1])
        x = ahead[:-1] + emissions[:-1]
        y = back[1:] + emissions[1:]
        equal = np.logaddexp(x + y, 0) + c
        same = 1 / (1 + np.exp(np.clip(np.logaddexp(x, y) - c - equal, -50, 50)))
        return sigmoid(ahead + emissions + back), np.r_[0.0, same]

    def learn(self, bins: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int) -> None:
        """Raise the likelihood of label sequences in which every line has its
        document's label. Documents count alike, whatever their length."""
        good = np.repeat(labels, counts).astype(float)
        weight = np.repeat(1 / counts, counts) / len(counts)
        inner = np.ones(len(good), dtype=bool)
        inner[np.cumsum(counts) - counts] = False
        adam = Adam(self.weights, 0.05)
        for _ in range(steps):
            p, same = self.marginals(self._emissions(bins), counts)
            error = (p - good) * weight
            emit = 1e-5 * self.weights["emit"]
            for near in range(3):
                for m in range(len(self.edges)):
                    emit[near, m] += np.bincount(bins[:, near, m], error, BINS + 1)
            chain = ((same - 1) * weight)[inner].sum(keepdims=True) + 1e-2 * self.weights["chain"]
            adam.step({"emit": emit, "level": error.sum(keepdims=True), "chain": chain})

    def score(self, texts: list[str]) -> np.ndarray:
        """Mean probability of a good line in each text, weighted by length."""
        measures, counts = line_measures(texts)
        good, _ = self.marginals(self._emissions(self.bins(measures, counts)), counts)
        weight, first = measures[:, 0].astype(float) + 1, np.cumsum(counts) - counts
        return np.clip(np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first), 0, 1)


def fit(docs: DataFrame, labels: DataFrame, limit: int = 4000, longest: int = 20_000, steps: int = 200) -> QualityModel:
    """Learn from at most ``limit`` documents of at most ``longest``
    characters; ``labels(doc_id, label)`` has 1 for good ones."""
    sample = labelled_sample(docs, labels, limit, longest).toPandas()
    measures, counts = line_measures(sample["text"].tolist() or [""])
    model = QualityModel(measures)
    if len(sample):
        model.learn(model.bins(measures, counts), counts, sample["label"].to_numpy(), steps)
    return model


def score(docs: DataFrame, model: QualityModel, chars: int = 2_000_000) -> DataFrame:
    """``score`` and ``row`` (a struct of the input columns) for every row of
    ``docs(doc_id, text)``: the share of the whole text that reads as good.

    A null or empty text is one empty line. Repeated rows get equal scores; an
    empty table gives no rows. A model without labelled documents scores 0.5.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            texts = texts.fillna("")
            size = texts.str.len().cumsum() // chars
            yield pd.Series(np.concatenate([model.score(part.tolist()) for _, part in texts.groupby(size)]) if len(texts) else [], dtype=float)

    scored = F.pandas_udf(run, "double")
    return docs.select(F.struct("*").alias("row"), scored(F.col("text").cast("string")).alias("score"))
