"""Curved and robust fits recover signals planted in made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from givesnap.models import diagnostics as D
from givesnap.models import fits as M


def frame(spark, **columns):
    return spark.createDataFrame(np.column_stack(list(columns.values())).tolist(), list(columns))


def test_few_values_need_no_penalty(spark):
    x = np.tile([1.0, 2.0, 3.0], 50)
    found = M.fit_splines(frame(spark, x=x, k=0 * x, label=x * x), {}, ("x", "k"))
    assert found.freedom["x"] == pytest.approx(2) and found.freedom["k"] == pytest.approx(0, abs=1)
    got = frame(spark, x=x[:3], k=0 * x[:3]).withColumns(found.columns).select(found.fit.prediction()).collect()
    assert [r[0] for r in got] == pytest.approx([1, 4, 9])


def test_kernel_fit_shrugs_off_wild_labels(spark):
    rng = np.random.default_rng(8)
    a, b = rng.uniform(-2, 2, 800), rng.uniform(-2, 2, 800)
    truth = np.sin(2 * a) + b * b / 2
    wild = np.where(rng.random(800) < 0.08, 40.0, 0.0)  # planted outliers, all upwards
    train, test = frame(spark, a=a, b=b, label=truth + wild), frame(spark, a=a, b=b, label=truth)
    kf = M.kernel_features(train, ["a", "b"], 100)
    error = lambda fit: M.kernel_predict(*fit[:1], kf, *fit[1:], test).agg(D.rmse()).first()[0]
    robust = error(M.fit_kernel_regression(train, kf))
    # An insensitive zone wider than any error's reach leaves parabolas, that is squared loss.
    squares = error(M.fit_kernel_regression(train, kf, epsilon=1e4, rounds=1))
    assert robust < 1 and robust < 0.4 * squares


def test_trend_follows_a_bend(spark):
    x = np.linspace(0, 10, 2000)
    rows = frame(spark, predicted=x, actual=np.abs(x - 5))
    trend = {r["point"]: r for r in D.smoothed_trend(rows, points=21, reach=0.1).collect()}
    assert len(trend) == 21
    away = [r for r in trend.values() if abs(r["predicted"] - 5) > 1]
    assert [r["trend"] for r in away] == pytest.approx([abs(r["predicted"] - 5) for r in away], abs=1e-6)
    assert trend[10]["trend"] < 0.5
    assert D.smoothed_trend(rows.limit(0)).count() == 0
    assert [r["trend"] for r in D.smoothed_trend(frame(spark, predicted=[2.0, 2.0], actual=[1.0, 3.0])).collect()][0] == 2
