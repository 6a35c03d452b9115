"""Wide giving per household, on ledger rows made up for the test."""

from __future__ import annotations

from decimal import Decimal

from givesnap.config import RunParams
from givesnap.plans.giving import household_giving


def ledger(spark):
    rows = [
        ("a", 2019, "G", "Y", "N", Decimal("10.50")), ("a", 2019, "G", "N", "Y", Decimal("4.50")), ("a", 2019, "P", "N", "N", Decimal("100")),
        ("a", 2001, "G", "N", "N", Decimal("7")), ("a", 2021, "Y", "N", "N", Decimal("3")), ("b", 2030, "G", "N", "N", Decimal("1")),
    ]
    return spark.createDataFrame(rows, "household_id string, fiscal_year int, tx_gypm_ind string, af_flag string, cru_flag string, hh_recognition_credit decimal(18,2)")


def test_totals_lags_and_targets(spark):
    found = {r["household_id"]: r for r in household_giving(ledger(spark), RunParams(training_fy=2019)).collect()}
    a, b = found["a"], found["b"]
    assert (a["cash_total"], a["pledge_total"], a["ngc_total"], a["af_total"], a["cru_total"]) == (22, 100, 122, Decimal("10.50"), Decimal("4.50"))
    assert (a["cash_tfy0"], a["pledge_tfy0"], a["cash_tfy1"], a["cash_target_fy2"], a["ngc_target_fy2"]) == (15, 100, None, 3, None)
    assert b["cash_total"] == 0 and b["cash_tfy0"] is None and b["cash_target_fy1"] is None


def test_a_ledger_row_adds_to_no_more_sums_than_there_are_measures(spark):
    plan = household_giving(ledger(spark), RunParams())._jdf.queryExecution().optimizedPlan().toString()
    by_row = [line for line in plan.splitlines() if "Aggregate [household_id" in line][-1]
    assert by_row.count("sum(") == 5
