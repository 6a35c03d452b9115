"""The stages together, on the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf0001)
        assert after.columns == docs.columns, name
        counts.append(after.count())
    assert all(0 < n <= counts[0] for n in counts[:-1])
    assert counts[1] < counts[0]


def test_run_ends_in_token_ids(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001).collect()
    assert rows and all(r["n_tokens"] == len(r["ids"]) > 0 for r in rows)
