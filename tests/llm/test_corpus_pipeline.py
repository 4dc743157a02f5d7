"""The pipeline from raw documents to shards, end to end on small tables."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from contrail.llm.tables import first_by_hash
from tests.llm.rows import prose


def test_shards_hold_training_data(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001).collect()
    given = {r["doc_id"]: r for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    assert all((r["text"], r["source"], r["lang"]) == (given[r["doc_id"]]["text"], given[r["doc_id"]]["source"], given[r["doc_id"]]["lang"]) for r in rows)
    assert len({r["doc_id"] for r in rows}) > len(given) / 2
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append((r["slot"], r["doc_id"]))
    repeats = sum(n > 1 for n in Counter(r["doc_id"] for r in rows).values())
    neighbours = 0
    for own in slots.values():
        own.sort()
        assert [s for s, _ in own] == list(range(len(own)))
        neighbours += sum(a[1] == b[1] for a, b in zip(own, own[1:]))
    assert repeats > 10 and neighbours < repeats / 2


def test_empty_documents(spark, sf0001, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "read_columns", lambda s, root, name, *c: s.read.parquet(f"{root}/{name}.parquet").select(*c).filter(F.lit(name != "documents")))
    assert corpus_pipeline.run(spark, sf0001).count() == 0


def test_sample_is_bounded_over_all_tasks(spark):
    rows = spark.range(0, 20_000, 1, 40).select("id", F.lit(prose(3, 1)).alias("text"))
    key = F.xxhash64("id")
    picked = first_by_hash(rows, key, 100, "id")
    assert [r["id"] for r in picked.collect()] == [r["id"] for r in rows.orderBy(key, "id").limit(100).collect()]
    assert 100 <= rows.filter(key < F.lit(-(1 << 63) + (1 << 64) * 200 // 20_000)).count() < 300
