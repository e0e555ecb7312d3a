import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import no_documents, odd_documents
from tradeflow.llm import records
from tradeflow.llm.token_ids import tokenizer_path


def test_documents_come_back_in_order_and_whole(spark, scratch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    docs = odd_documents(spark)
    folder = f"{scratch}/records"
    manifest = records.write_records(docs.repartition(5), folder, tokenizer_path())
    read = records.read_records(spark, folder).orderBy("start").collect()
    assert manifest.agg({"records": "sum"}).first()[0] == len(read) == docs.count()
    ids = [r.doc_id for r in read]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    key = lambda r: (r[0] is not None, r[0] or 0, r[1])
    expected = sorted(((r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]) for r in docs.collect()), key=key)
    assert sorted(((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in read), key=key) == expected
    at = 0
    for r in read:
        assert r.start == at
        at += len(r.ids) // 4
    shuffled = records.read_records(spark, folder, shuffle_seed=1).collect()
    assert sorted(shuffled, key=lambda r: r.start) == read


def test_damage_is_noticed():
    whole = records.frame(7, np.array([1, 70_000], "<u4"))
    doc_id, ids = records.read_record(io.BytesIO(whole))
    assert doc_id == 7 and ids.tolist() == [1, 70_000]
    assert records.read_record(io.BytesIO(records.frame(None, np.array([], "<u4"))))[0] is None
    for i in range(len(whole)):
        bad = bytearray(whole)
        bad[i] ^= 1
        with pytest.raises(ValueError):
            records.read_record(io.BytesIO(bytes(bad)))
    with pytest.raises(ValueError):
        records.read_record(io.BytesIO(whole[:-1]))


def test_an_empty_table_gives_no_rows(spark, scratch):
    records.write_records(no_documents(spark), f"{scratch}/none", tokenizer_path())
    assert records.read_records(spark, f"{scratch}/none").count() == 0


def test_shards_are_read_by_many_tasks(spark, scratch):
    docs = spark.range(4000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so few rows would be one shard
    try:
        shards = records.write_records(docs, f"{scratch}/many", tokenizer_path()).count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    found = records.read_records(spark, f"{scratch}/many").select(F.spark_partition_id().alias("task")).distinct().count()
    assert shards > 1 and found == shards


def test_addresses_of_spark_and_arrow_name_the_same_store(monkeypatch, scratch):
    assert records.file_store(scratch)[1] == scratch
    monkeypatch.setattr(records, "FileSystem", type("Store", (), {"from_uri": staticmethod(lambda uri: uri)}))
    assert [records.file_store(f"{s}://bucket/a") for s in ("s3a", "s3n", "s3", "hdfs")] == ["s3://bucket/a"] * 3 + ["hdfs://bucket/a"]
