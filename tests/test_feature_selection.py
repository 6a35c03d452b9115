"""Features are chosen so that no two kept ones are collinear; the rows are made up for the test."""

from __future__ import annotations

import numpy as np

from givesnap.models.diagnostics import feature_selection


def test_close_copies_and_constants_are_dropped(spark):
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=400), rng.normal(size=400)
    columns = {
        "strong": a,
        "copy": -a + rng.normal(scale=0.2, size=400),
        "twin": b,
        "other": b,
        "constant": np.full(400, 0.1),
        "label": 2 * a + b + rng.normal(scale=0.1, size=400),
    }
    df = spark.createDataFrame([tuple(map(float, r)) for r in zip(*columns.values())], list(columns))
    got = {r["feature"]: r for r in feature_selection(df, [c for c in columns if c != "label"]).collect()}
    assert {f for f, r in got.items() if r["kept"]} == {"strong", "other"}  # equal features go by name
    assert got["copy"]["dropped_for"] == "strong" and got["copy"]["corr"] == round(np.corrcoef(a, columns["copy"])[0, 1], 2) < -0.8
    assert (got["twin"]["dropped_for"], got["twin"]["corr"]) == ("other", 1.0)
    assert got["constant"]["label_corr"] is None and got["constant"]["dropped_for"] is None
    assert got["strong"]["label_corr"] == round(np.corrcoef(a, columns["label"])[0, 1], 4)
