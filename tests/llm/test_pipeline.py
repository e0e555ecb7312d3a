import random

import corpus_pipeline
from tests.llm.corpus import DOCS, ODD_TEXTS, sentence
from tradeflow.llm import mixing


def test_stages_decide_and_pass_documents_on(spark, scratch):
    rng = random.Random(9)
    insults = ["blarg", "snorfle", "gronk"]  # invented words that stand for insults
    clean = [sentence(rng, 120) for _ in range(300)]
    toxic = [" ".join([*sentence(rng, 60).split(), *rng.choices(insults, k=4)]) for _ in range(100)]
    rows = [(i, t, f"s{i % 4}", len(t)) for i, t in enumerate(clean + toxic)]
    rows += [(1000 + i, clean[i], "copy", len(clean[i])) for i in range(20)]
    rows += [(2000, "write to made.up@mail.example.com or call", "s1", 40)]
    rows += [(3000 + i, t, None, 0) for i, t in enumerate(ODD_TEXTS)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 300)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    dtypes, kept = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        if name != "packing":
            assert docs.dtypes == dtypes
        docs.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert len(kept["toxicity"] & set(range(300))) >= 295 and len(kept["toxicity"] & set(range(300, 400))) <= 5
    assert not kept["near-duplicates"] & set(range(1000, 1020)) and 0 < len(kept["near-duplicates"])
    masked = spark.read.parquet(f"{scratch}/personal data").where("doc_id = 2000").first()
    assert masked.text == "write to <EMAIL> or call" and masked.n_chars == len(masked.text)
    assert kept["near-duplicates"] == kept["personal data"] == kept["mixing"] == kept["packing"]
    assert corpus_pipeline.run(spark, scratch).agg({"length": "sum"}).first()[0] > 0


def test_sequences_follow_the_mixture_over_unequal_files(spark, scratch):
    rng = random.Random(5)
    # The large source fills the mixture's end, and its long texts the largest files.
    rows = [(i, sentence(rng, 400 if i < 900 else 5), "large" if i < 900 else f"small{i % 3}", 0) for i in range(1200)]
    docs = spark.createDataFrame(rows, DOCS)
    place = {r.doc_id: (r.slot, r.position) for r in mixing.mix(docs).collect()}
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")
    try:
        corpus_pipeline.in_mixed_order(spark, docs, scratch).write.parquet(f"{scratch}/mixed")
        mixed = spark.read.parquet(f"{scratch}/mixed")
        assert len(mixed.inputFiles()) > 3
        pieces = corpus_pipeline.in_sequences(spark, mixed, scratch).select("doc_id", "sequence_id").collect()
    finally:
        spark.conf.unset(merge)
    tasks = {}
    for r in pieces:
        tasks.setdefault(r.sequence_id >> 33, []).append(place[r.doc_id])
    stretches = [(min(tasks[t]), max(tasks[t])) for t in sorted(tasks)]
    assert len(stretches) > 3 and all(a[1] < b[0] for a, b in zip(stretches, stretches[1:]))
