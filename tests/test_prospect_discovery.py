"""Households without a manager, ranked; all persons and reports are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from givesnap.config import RunParams
from givesnap.plans.prospects import last_contacts, unmanaged_households


def test_unmanaged_households_are_ranked_with_gaps_kept(spark):
    scores = spark.createDataFrame(
        [("h1", "a", 2.0), ("h1", "b", 3.0), ("h2", "c", 9.0), ("h3", "d", 3.0), ("h0", "e", 1.0)],
        "household_id string, id_number string, predicted double",
    )
    managers = spark.createDataFrame([("h2", "Y")], "household_id string, gos_flag string")
    ratings = spark.createDataFrame([("h3", Decimal(500)), ("h2", None)], "household_id string, evaluation_lower_bound decimal(18,2)")
    contacts = spark.createDataFrame([("h1", dt.date(2019, 5, 1))], "household_id string, last_contact date")
    got = [tuple(r) for r in unmanaged_households(scores, managers, ratings, contacts).orderBy("priority").collect()]
    assert got == [
        ("h1", 3.0, None, dt.date(2019, 5, 1), 1),
        ("h3", 3.0, Decimal(500), None, 2),
        ("h0", 1.0, None, None, 3),
    ]


def test_last_contact_ends_with_the_year(spark):
    people = spark.createDataFrame([("a", "h1", "Y"), ("b", "h1", "N"), ("c", "h2", "Y")], "id_number string, household_id string, household_record string")
    reports = spark.createDataFrame(
        [("a", dt.datetime(2019, 3, 1)), ("b", dt.datetime(2019, 8, 31, 23, 59)), ("b", dt.datetime(2019, 9, 1)), ("c", dt.datetime(2020, 1, 1))],
        "id_number string, contact_date timestamp_ntz",
    )
    got = last_contacts(people, reports, RunParams(training_fy=2019)).collect()
    assert [tuple(r) for r in got] == [("h1", dt.date(2019, 8, 31))]
