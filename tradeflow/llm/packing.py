"""Packing documents into training sequences of equal attention cost."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.token_ids import shared_encoder

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def attention_cost(length: int, quadratic: float) -> float:
    """Work for one document piece: linear layers plus attention inside it."""
    return length + quadratic * length * length


def balance(lengths: list[int], capacity: int, quadratic: float) -> list[tuple[int, int, int, int]]:
    """Assign pieces, longest first, each to the cheapest sequence with room.

    The fewest sequences that can hold all tokens are opened. A piece that
    fits nowhere whole fills up the emptiest sequence and its rest goes on.
    Returns ``(piece, cut at, length, sequence)`` rows.
    """
    count = -(-sum(lengths) // capacity)
    room = np.full(count, capacity, dtype=np.int64)
    cost = np.zeros(count)
    placed = []
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        at = 0
        while at < lengths[piece]:
            left = lengths[piece] - at
            fits = room >= left
            to = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
            take = min(left, int(room[to]))
            placed.append((piece, at, take, to))
            room[to] -= take
            cost[to] += attention_cost(take, quadratic)
            at += take
    return placed


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 2048,
         quadratic: float = 1 / 4096, group_tokens: int = 1 << 20) -> DataFrame:
    """Pack ``docs(doc_id, text)`` into sequences of at most ``capacity`` ids.

    Every document is encoded whole and closed with ``end_id``. Stretches of
    ``capacity`` ids are sequences of their own; what remains of each document
    is balanced within groups of about ``group_tokens`` ids, so a group leaves
    less than one sequence of padding. Tasks pack what they read: no shuffle,
    and memory holds one group.

    Returns one row per piece with its ``ids`` (little-endian unsigned 32-bit),
    where it starts in the document and where it lies in its sequence. A null
    or empty text is a document of the end id alone; repeated rows are packed
    each; an empty table gives no rows; other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(tokenizer_file)
        base, opened = TaskContext.get().partitionId() << 33, 0
        waiting: list[tuple] = []
        tokens = 0

        def close() -> pd.DataFrame:
            nonlocal opened, waiting, tokens
            placed = balance([len(ids) for _, _, _, ids in waiting], capacity, quadratic)
            filled: dict[int, int] = {}
            rows = []
            for piece, at, length, to in placed:
                doc_id, start, total, ids = waiting[piece]
                offset = filled.get(to, 0)
                filled[to] = offset + length
                rows.append((doc_id, start + at, length, total, base + opened + to, offset, ids[at : at + length].tobytes()))
            opened += len(filled)
            waiting, tokens = [], 0
            return _frame(rows)

        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                full = []
                for doc_id, ids in zip(part["doc_id"].astype("Int64"), encoder.encode(part["text"].fillna("").tolist())):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    whole = len(ids) // capacity * capacity
                    for start in range(0, whole, capacity):
                        full.append((doc_id, start, capacity, len(ids), base + opened, 0, ids[start : start + capacity].tobytes()))
                        opened += 1
                    if whole < len(ids):
                        waiting.append((doc_id, whole, len(ids), ids[whole:]))
                        tokens += len(ids) - whole
                if full:
                    yield _frame(full)
                if tokens >= group_tokens:
                    yield close()
        if waiting:
            yield close()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(run, PIECES)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
    return out.astype({"doc_id": "Int64"})
