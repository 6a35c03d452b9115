"""Every fitted model has its row in the comparison."""

from __future__ import annotations

from functools import partial

import pytest

from givesnap.jobs import modelling


def test_comparison_has_every_fit(spark, sf0001, monkeypatch):
    monkeypatch.setattr(modelling.M, "fit_forest", partial(modelling.M.fit_forest, trees=3))  # its size does not matter here
    rows = {r["model"]: r for r in modelling.holdout_errors(spark, sf0001).collect()}
    assert set(rows) == {"forest", "linear", "additive", "kernel", "spline", "summed_lags"}
    assert all(r["rmse"] is not None and r["mae_train"] is not None for r in rows.values())
    alone = modelling.spline_additive_fit(spark, sf0001).first()
    assert rows["spline"]["rmse"] == pytest.approx(alone["rmse"]) and rows["linear"]["rmse"] == pytest.approx(alone["linear_rmse"])
