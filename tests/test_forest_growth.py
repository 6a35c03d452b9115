"""The forest grows on rows made up for the test: large nodes are split by all tasks, small ones by one each."""

from __future__ import annotations

import time

import numpy as np

from givesnap.models import diagnostics as D
from givesnap.models.fits import fit_forest


def planted(spark, n):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(n, 3))
    label = np.sign(x[:, 0]) * x[:, 1] + rng.normal(scale=0.1, size=n)
    return spark.createDataFrame(np.column_stack([x, label]).tolist(), ["a", "b", "c", "label"]).repartition(4).localCheckpoint()


def test_many_unpruned_trees_grow_in_little_time(spark):
    rows = planted(spark, 20_000)
    start = time.perf_counter()
    model = fit_forest(rows, ("a", "b", "c"), (), trees=200)
    assert time.perf_counter() - start < 45
    assert model.transform(rows).agg(D.rmse()).first()[0] < 0.2
