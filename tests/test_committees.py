"""Leadership committees are a parameter."""

from __future__ import annotations

from givesnap.jobs.engagement import committee_summary


def test_every_role_on_a_leading_committee_counts(spark, sf001):
    none = {r["household_id"]: r for r in committee_summary(spark, sf001).collect()}
    some = {r["household_id"]: r for r in committee_summary(spark, sf001, leading=("C01",)).collect()}
    assert set(none) == set(some)
    gained = [h for h in none if some[h]["committee_ldr"] > none[h]["committee_ldr"]]
    assert gained and all(some[h]["committee_ldr"] == none[h]["committee_ldr"] + 1 for h in gained)
    assert all(some[h]["committee_ldr"] >= none[h]["committee_ldr"] for h in none)
