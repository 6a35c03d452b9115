"""The grade classifier on held-out rows of planted token signals."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from givesnap.llm import quality


def made_up(n, seed):
    """Texts whose grade a few planted words and symbols decide; all invented for the test."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(20, 60))]
        grade = rng.choice([0, 1, 2, 2])
        if grade == 0:
            words.insert(5, rng.choice(["nasty", "vile"]))
        if grade == 1:
            words = [w + "%%%" for w in words]
        rows.append((i, " ".join(words), "x", grade))
    return rows


def test_held_out_grades(spark):
    rows = made_up(1500, 1)
    docs = spark.createDataFrame([r[:3] for r in rows] + [(None, None, "x"), (5000, "", "x"), (5001, "w1 " * 90_000, "x")], "doc_id long, text string, rating string")
    labels = spark.createDataFrame(
        [(i, int(g != 1), int(g == 0)) for i, _, _, g in rows[:1000]] + [(1200, None, 0), (None, 1, 0), (99_999, 1, 0)],
        "doc_id long, quality int, toxic int",
    )
    model = quality.train(docs, labels)
    got = quality.graded(docs, model).select("doc_id", "rating.*").collect()
    assert len(got) == 1503
    top = {r["doc_id"]: r["top_probability"] for r in got}
    right = [(top[i] >= 0.5) == (g == 2) for i, _, _, g in rows[1000:]]
    assert np.mean(right) > 0.95
    grade = {r["doc_id"]: r["expected_grade"] for r in got}
    means = [np.mean([grade[i] for i, _, _, g in rows[1000:] if g == k]) for k in range(3)]
    assert means[0] < means[1] < means[2]


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = quality.train(docs, labels)
    assert not model.weights.any() and (np.diff(model.thresholds) >= 0).all()
    assert quality.graded(docs.filter(F.lit(False)), model).count() == 0
