"""What was on record when: contacts before a gift, and the ledger of earlier year ends, on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from givesnap.plans.attribution import contact_gift_attribution
from givesnap.plans.known_ledger import giving_restatement
from givesnap.sources.tables import SCHEMAS


def postings(spark, rows):
    """Ledger rows from (tx_number, household_id, credit, date, posted), each a gift of one line."""
    full = []
    for tx, household, credit, date, posted in rows:
        d = dt.datetime.fromisoformat(date)
        row = {
            "tx_number": tx, "tx_sequence": 1, "household_id": household, "tx_gypm_ind": "G", "date_of_record": d,
            "fiscal_year": d.year + (d.month >= 9), "hh_recognition_credit": Decimal(credit), "posted_at": dt.datetime.fromisoformat(posted),
        }
        full.append(tuple(row.get(f.name) for f in SCHEMAS["gift_ledger"].fields))
    return spark.createDataFrame(full, SCHEMAS["gift_ledger"])


REPORTS = [
    (1, "a", "V", "2018-03-01 09:00"), (2, "b", "P", "2018-03-01 17:00"), (2, "b", "P", "2018-03-01 17:00"),
    (3, "a", "E", "2018-03-02 23:59"), (4, "a", None, "2018-06-01 00:00"), (5, "x", "V", "2018-06-01 10:00"),
]


@pytest.mark.parametrize("later", [[], [(9, "b", "V", "2019-07-01 08:00")]])
def test_last_contact_before_each_gift(spark, later):
    # a and b are one household, x another; report 2 came twice.
    people = spark.createDataFrame([("a", "a"), ("b", "a"), ("x", "x")], "id_number string, household_id string")
    reports = spark.createDataFrame(
        [(i, who, "o", kind, dt.datetime.fromisoformat(at)) for i, who, kind, at in REPORTS + later],
        "report_id long, id_number string, author_id string, contact_type string, contact_date timestamp_ntz",
    )
    gifts = [
        (1, "a", "5", "2018-02-28", 0, None, None), (2, "a", "5", "2018-03-01 08:00", 0, 2, 0), (3, "a", "5", "2018-03-02", 0, 3, 0),
        (4, "a", "5", "2019-06-01", 0, 4, 365), (5, "a", "5", "2019-06-02", 0, None, None), (6, "x", "5", "2018-07-01", 0, 5, 30),
        (7, "none", "5", "2018-07-01", 0, None, None), (8, "a", "0", "2018-03-02", 0, "no credit", None),
    ]
    ledger = postings(spark, [(tx, hh, credit, date, "2020-01-01") for tx, hh, credit, date, *_ in gifts])
    got = {r["tx_number"]: (r["report_id"], r["days_before"]) for r in contact_gift_attribution(people, ledger, reports).collect()}
    assert got == {g[0]: g[5:] for g in gifts if g[5] != "no credit"}


def test_ledger_as_each_year_end_knew_it(spark):
    rows = [
        (1, "a", "10", "2015-01-01", "2015-02-01"),
        (1, "a", "10", "2015-01-01", "2015-02-01"),  # an exact repeat
        (1, "a", "4", "2015-01-01", "2016-10-01"),  # replaced in fiscal year 2017
        (2, "b", "3", "2015-01-01", "2015-03-01"),
        (2, "b", "8", "2015-01-01", "2015-04-01"),  # within the year: no year end knew 3
        (3, "c", "7", "2015-08-31", "2015-09-01"),  # posted after the year had ended
    ]
    got = {(r["fiscal_year"], r["known_fy"]): tuple(r)[2:] for r in giving_restatement(postings(spark, rows), range(2014, 2019)).collect()}
    now = (19, 3)
    assert got == {(2015, 2015): (18, 2, *now), (2015, 2016): (25, 3, *now), (2015, 2017): (19, 3, *now), (2015, 2018): (19, 3, *now)}
