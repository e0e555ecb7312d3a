"""Token ids stored as length-delimited binary records with an offset index.

A shard is a file of records. Each record is framed as

    length of the payload      unsigned 64-bit
    masked CRC-32 of the length        32-bit
    payload                    length bytes
    masked CRC-32 of the payload       32-bit

all little-endian. The payload holds the document id (signed 64-bit), one
byte that is 1 if there is an id, one byte with the bytes per token id (2 or
4), and the token ids. Beside each shard lies its index, the records' offsets
as unsigned 64-bit numbers, so that readers can seek in any order. The table
in ``manifest`` names the shards in document order; files that a failed task
left behind aren't in it.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.llm.token_ids import shared_encoder

_HEAD = struct.Struct("<QI")
_DOCUMENT = struct.Struct("<qBB")
_CHECK = struct.Struct("<I")


def masked_crc(data: bytes) -> int:
    """CRC-32 turned by 15 bits plus a constant, so that checksums of data
    that itself holds checksums stay useful."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """One framed record."""
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    payload = _DOCUMENT.pack(doc_id or 0, doc_id is not None, width) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(payload))
    return length + _CHECK.pack(masked_crc(length)) + payload + _CHECK.pack(masked_crc(payload))


def read_record(file) -> tuple[int | None, np.ndarray]:
    """The record at the file's position; damaged records raise ValueError."""
    head = file.read(_HEAD.size)
    if len(head) < _HEAD.size or _HEAD.unpack(head)[1] != masked_crc(head[:8]):
        raise ValueError("the record's length is damaged")
    size = _HEAD.unpack(head)[0]
    data = file.read(size + _CHECK.size)
    payload = data[:size]
    if len(data) < size + _CHECK.size or _CHECK.unpack(data[size:])[0] != masked_crc(payload):
        raise ValueError("the record's payload is damaged")
    doc_id, known, width = _DOCUMENT.unpack_from(payload)
    return doc_id if known else None, np.frombuffer(payload, f"<u{width}", offset=_DOCUMENT.size).astype("<u4")


def file_store(folder: str) -> tuple[FileSystem, str]:
    """The store a folder lies in and its path there. Spark's ``s3a`` addresses
    name the same objects as ``s3`` ones."""
    scheme, parted, rest = folder.partition("://")
    return FileSystem.from_uri(f"s3://{rest}" if parted and scheme in ("s3a", "s3n") else folder)


def write_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Encode ``docs(doc_id, text)`` whole, close each with ``end_id`` and
    write them to ``folder`` in ascending order of doc_id, a shard per task.

    ``folder`` must be one that all executors reach (a shared path or an
    object store's URI). Null ids come first; equal ids lie together in the
    order of their texts' hashes; a null text is empty. Returns the manifest:
    ``shard, file, records, tokens``. An empty table gives an empty manifest.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        shard, name = task.partitionId(), f"{task.partitionId():05d}-{uuid.uuid4().hex}.records"
        encoder, store, root = shared_encoder(tokenizer_file), *file_store(folder)
        file, offsets, at, tokens = None, [], 0, 0
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.iloc[first : first + 500]
                file = file or store.open_output_stream(f"{root}/{name}")
                for doc_id, ids in zip(part["doc_id"].astype("Int64"), encoder.encode(part["text"].fillna("").tolist())):
                    record = frame(None if doc_id is pd.NA else int(doc_id), np.append(ids, np.uint32(end_id)))
                    offsets.append(at)
                    at += file.write(record)
                    tokens += len(ids) + 1
        if file:
            file.close()
            with store.open_output_stream(f"{root}/{name}.index") as index:
                index.write(np.array(offsets, "<u8").tobytes())
            yield pd.DataFrame({"shard": [shard], "file": [name], "records": [len(offsets)], "tokens": [tokens]})

    store, root = file_store(folder)
    store.create_dir(root, recursive=True)
    manifest = f"{folder}/manifest"
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInPandas(run, "shard long, file string, records long, tokens long")
     .write.parquet(manifest))
    return docs.sparkSession.read.parquet(manifest)


def read_records(spark: SparkSession, folder: str, shuffle_seed: int | None = None) -> DataFrame:
    """Read a folder of records back: ``doc_id, start, ids``.

    ``start`` counts the ids of all documents before this one in document
    order. With ``shuffle_seed`` each shard's records are read in a random
    order through its index.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    shards = manifest.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = file_store(folder)
        for row in (r for b in batches for r in b.itertuples()):
            with store.open_input_stream(f"{root}/{row.file}.index") as index:
                offsets = np.frombuffer(index.read(), "<u8")
            if shuffle_seed is None:
                with store.open_input_stream(f"{root}/{row.file}", buffer_size=1 << 20) as file:
                    yield from _rows((read_record(file) for _ in offsets), row.before)
            else:
                # Starts need the lengths of earlier records; the offsets give them.
                yield from _shuffled(store, f"{root}/{row.file}", offsets, row.before, [shuffle_seed, row.shard])

    # With a number of its own, a task isn't merged with others for having few rows.
    return shards.repartitionByRange(max(1, manifest.count()), "shard").mapInPandas(run, "doc_id long, start long, ids binary")


def _rows(records: Iterator[tuple], start: int, rows: int = 500) -> Iterator[pd.DataFrame]:
    out: list[tuple] = []
    for doc_id, ids in records:
        out.append((doc_id, start, ids.tobytes()))
        start += len(ids)
        if len(out) == rows:
            yield _frame(out)
            out = []
    if out:
        yield _frame(out)


def _shuffled(store, path: str, offsets: np.ndarray, before: int, seed: list[int]) -> Iterator[pd.DataFrame]:
    with store.open_input_file(path) as file:
        starts = np.empty(len(offsets), dtype=np.int64)
        for i, at in enumerate(offsets):
            file.seek(int(at))
            size = _HEAD.unpack(file.read(_HEAD.size))[0]
            width = _DOCUMENT.unpack(file.read(_DOCUMENT.size))[2]
            starts[i] = before
            before += (size - _DOCUMENT.size) // width
        out = []
        for i in np.random.default_rng(seed).permutation(len(offsets)):
            file.seek(int(offsets[i]))
            doc_id, ids = read_record(file)
            out.append((doc_id, starts[i], ids.tobytes()))
            if len(out) == 500:
                yield _frame(out)
                out = []
        if out:
            yield _frame(out)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["doc_id", "start", "ids"]).astype({"doc_id": "Int64"})
