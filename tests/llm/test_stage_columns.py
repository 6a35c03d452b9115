"""Stages leave the caller's own columns alone, whatever their names."""

from __future__ import annotations

import random

import pytest

from givesnap.llm import mixing, quality, repeats, simhash

NAMES = ["rating", "row_key", "uid", "own", "spans", "size", "part", "copy", "kept", "left", "of", "key", "range", "fp", "others", "found"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(9)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))
    rows = [(i, text() if i % 2 else "### " * 60 + text(), f"s{i % 3}", *(f"{name} of {i}" for name in NAMES)) for i in range(40)]
    return spark.createDataFrame(rows, ["doc_id", "text", "source", *NAMES])


@pytest.mark.parametrize("stage", ["quality", "simhash", "repeats", "mixing"])
def test_own_columns_survive(spark, docs, stage):
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    run = {
        "quality": lambda: quality.without_rejected(docs, labels),
        "simhash": lambda: simhash.without_near_duplicates(docs),
        "repeats": lambda: repeats.deduplicated_texts(docs),
        "mixing": lambda: mixing.mixed_documents(docs),
    }[stage]()
    assert run.columns == docs.columns
    rows = run.collect()
    assert len(rows) >= 15
    for r in rows:
        assert [r[name] for name in NAMES] == [f"{name} of {r['doc_id']}" for name in NAMES]
