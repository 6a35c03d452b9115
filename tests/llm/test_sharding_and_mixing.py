"""Shards and source mixes over small made-up tables."""

from __future__ import annotations

import re
import zlib

import pytest
from pyspark.sql import functions as F

from givesnap.llm import mixing, sharding

ROWS = [(i, f"{'word ' * (i % 37)}é{i}", "ab"[i % 2] if i % 7 else None) for i in range(600)]
ODD = [(None, None, None), (None, "", "a"), (5, "   ", "b"), (5, "   ", "b"), (9, "x " * 5000, "a")]
SCHEMA = "doc_id long, text string, source string, shard string, size string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "own", "own") for r in ROWS + ODD], SCHEMA)


def test_shards_are_even_and_slots_gapless(docs):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    rows = sharding.shard_by_bytes(docs, ["doc_id", "text"], size, shards=4, range_mb=1).collect()
    assert len(rows) == len(ROWS) + len(ODD)
    assert {r["size"] for r in rows} == {"own"}  # a column of that name stays as it was
    by = {}
    for r in rows:
        by.setdefault(r["shard"], []).append(r)
    sizes = [sum(len((r["text"] or "").encode()) + 16 for r in v) for v in by.values()]
    assert sorted(by) == [0, 1, 2, 3]
    assert max(sizes) - min(sizes) <= 2 * 10_016
    assert all(sorted(r["slot"] for r in v) == list(range(len(v))) for v in by.values())


def test_shards_of_nothing(docs):
    assert sharding.shard_by_bytes(docs.limit(0), ["doc_id"], F.lit(1), shards=4).count() == 0


def test_splitters_cut_ties_at_a_key(spark):
    keys = spark.createDataFrame([(7, 10)] * 50 + [(2**62, 10)] * 50, "key long, size long")
    assert 7 < sharding.find_splitters(keys, 2, 0.001)[0] <= 2**62


def test_sharded_documents_checksums(spark, sf0001):
    rows = sharding.sharded_documents(spark, sf0001).collect()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    for r in rows:
        raw = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(raw) + 16, zlib.crc32(raw))


def test_budget_is_shared_again_when_a_source_is_full():
    assert mixing.share_budget([10, 100, 0], [5, 2, 1], 110, 3) == [30.0, 80.0, 0.0]
    assert mixing.share_budget([], [], 0, 3) == []


def test_mix_takes_the_exact_budget(docs):
    rows = mixing.mix_sources(docs, range_rows=100).collect()
    assert len(rows) == len(ROWS) + len(ODD)
    taken, target = {}, {}
    for r in rows:
        words = len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
        assert r["size"] == words and 0 <= r["taken"] <= 3 * words
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        target[r["source"]] = r["target"]
    assert taken == {k: round(v) for k, v in target.items()}
    assert target["a"] > target["b"] > target[None] > 0


def test_mix_is_the_same_again(docs):
    a, b = (sorted(map(str, mixing.mix_sources(docs.repartition(n)).collect())) for n in (1, 5))
    assert a == b


def test_mixed_documents_hold_the_words_taken(docs):
    want = sum(r["taken"] for r in mixing.mix_sources(docs).select("taken").collect())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r["text"] or "").split()) for r in mixed.collect()) == want
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_a_large_source_is_spread_over_tasks(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('word ', 5000) AS text", "'a' AS source")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        assert mixing.mix_sources(docs).select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set(key, "true")
