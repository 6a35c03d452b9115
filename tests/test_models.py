"""Model building blocks on small inputs built here, checked against direct
computations: folds, least squares, error measures, QQ pairs, collinearity."""

from __future__ import annotations

import math
import time
from statistics import NormalDist

import numpy as np
import pytest

from givesnap.models import diagnostics as D
from givesnap.models.frame import assign_folds, fold_sizes


def test_fold_dealing_sizes_and_repeatability(spark):
    keys = spark.createDataFrame([(f"h{i:03d}",) for i in range(25)] + [("h001",), (None,)], "household_id string")
    folds = assign_folds(keys, "household_id", 2956859)
    rows = folds.collect()
    assert len(rows) == 25 and len({r[0] for r in rows}) == 25
    sizes = {r["fold"]: r["households"] for r in fold_sizes(folds).collect()}
    order = [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, -1]
    assert sizes == {f: math.ceil((25 - i) / 11) for i, f in enumerate(order)}
    again = {r[0]: r[1] for r in assign_folds(keys.repartition(5), "household_id", 2956859).collect()}
    assert again == {r[0]: r[1] for r in rows}


def test_holdout_errors_skip_nulls(spark):
    # Test-fold errors 3, -4 and NULL; training errors the same.
    rows = [("m", "a", 1, 5.0, 2.0), ("m", "b", 1, 0.0, 4.0), ("m", "c", 1, 1.0, None),
            ("m", "d", 2, 5.0, 2.0), ("m", "e", 3, 0.0, 4.0), ("m", "f", 4, None, 1.0)]
    scored = spark.createDataFrame(rows, "model string, id_number string, fold int, label double, prediction double")
    (r,) = D.holdout_errors(scored).collect()
    assert r["rmse"] == pytest.approx(math.sqrt(12.5))
    assert r["mae_train"] == pytest.approx(3.5)


@pytest.mark.parametrize("n", [7, 40])
def test_normal_qq_pairs(spark, n):
    values = spark.createDataFrame([(float(v),) for v in reversed(range(n))], "v double")
    got = D.normal_qq(values, "v").orderBy("i").collect()
    assert [r["sample"] for r in got] == [float(v) for v in range(n)]
    for r in got:
        i = r["i"]
        p = (i - 0.375) / (n + 0.25) if n <= 10 else (i - 0.5) / n
        assert r["theoretical"] == pytest.approx(NormalDist().inv_cdf(p), abs=1e-6)


def test_correlations_and_collinear_rounding(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(size=300)
    b = a + rng.normal(scale=0.2, size=300)
    c = rng.normal(size=300)
    df = spark.createDataFrame([(float(x), float(y), float(z), 1.0) for x, y, z in zip(a, b, c)],
                               "a double, b double, c double, k double")
    corr = {(r[0], r[1]): r[2] for r in D.correlations(df, ["a", "b", "c", "k"]).collect()}
    assert len(corr) == 12
    assert corr[("a", "b")] == corr[("b", "a")] == round(float(np.corrcoef(a, b)[0, 1]), 2)
    assert corr[("a", "k")] is None
    pairs = D.collinear_pairs(spark.createDataFrame(
        [("x", "y", 0.80), ("y", "x", 0.80), ("x", "z", 0.81), ("z", "w", -0.9), ("w", "v", None)],
        "var1 string, var2 string, corr double")).collect()
    assert [tuple(r) for r in pairs] == [("x", "z", 0.81), ("z", "w", -0.9)]
