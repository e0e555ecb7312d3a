"""Small corpora that the tests build. All texts are made up."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, source string, n_chars long"
# Rows that any operation must take: nulls, blanks, repeats, odd characters, a
# very long text, and (in `odd_documents`) columns with names used inside.
ODD_TEXTS = [None, "", " ", "\n\n", "a", "word", "the the the", "Zeile eins\nZeile zwei", "tab\there  two  spaces \n x", "emoji 😀 und ß é", "<|endoftext|>", "x" * 30_000, "long text, and more. " * 5_000]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(["the", "of", "and", "a"]) if rng.random() < 0.4 else "".join(rng.choices("aeioubdgklmnrst", k=rng.randint(2, 8))) for _ in range(words))


def odd_documents(spark, rows=None):
    rng = random.Random(4)
    texts = [*ODD_TEXTS, *(sentence(rng, rng.randint(1, 300)) for _ in range(30))]
    rows = [(None if i % 11 == 5 else i, t, None if i % 7 == 3 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)] if rows is None else rows
    rows = rows + rows[:3] + rows[-2:]
    extra = "fingerprint string, score double, row string, `text hash` int, slot long"
    return spark.createDataFrame([(*r, "f", 0.5, "r", 1, 2) for r in rows], f"{DOCS}, {extra}")


def no_documents(spark):
    return spark.createDataFrame([], DOCS)
