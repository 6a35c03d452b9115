"""Streamed totals equal the batch answer, across restarts and re-postings."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from givesnap.sources.ledger import clean_ledger
from givesnap.sources.tables import SCHEMAS
from givesnap.streaming.contact_counts import run_contact_counts
from givesnap.streaming.ledger_totals import fy_totals, run_ledger_totals


def _posting(tx, seq, hh, kind, fy, credit, posted_day):
    return (tx, seq, hh, None, kind, "GF", None, None, "AL1", dt.datetime(2019, 1, 1), fy,
            Decimal(credit), None, "N", "N", dt.datetime(2020, 1, posted_day))


def _batch_totals(rows_df):
    led = clean_ledger(rows_df).filter(F.col("fiscal_year").isNotNull())
    return {
        (r[0], r[1]): tuple(r[2:])
        for r in led.groupBy("household_id", "fiscal_year").agg(
            F.sum(F.when(F.col("tx_gypm_ind") != "P", F.col("hh_recognition_credit")).otherwise(0)),
            F.sum(F.when(F.col("tx_gypm_ind") == "P", F.col("hh_recognition_credit")).otherwise(0)),
            F.sum(F.when(F.col("tx_gypm_ind") != "Y", F.col("hh_recognition_credit")).otherwise(0)),
            F.count(F.lit(1)),
        ).collect()
    }


def test_ledger_stream_restart_and_reposting(spark):
    # Made-up postings for the test: an exact repeat, a re-posting that moves
    # a gift to another household, a re-posting that arrives before the one it
    # loses to, an invalid kind, and a NULL fiscal year.
    first = [
        _posting(1, 1, "h1", "G", 2020, "10.00", 1),
        _posting(1, 1, "h1", "G", 2020, "10.00", 1),
        _posting(2, 1, "h1", "P", 2020, "100.00", 1),
        _posting(3, 1, "h2", "G", 2021, "7.00", 3),
        _posting(4, 1, "h2", "Z", 2021, "9.00", 1),
        _posting(5, 1, "h3", "G", None, "4.00", 1),
    ]
    second = [
        _posting(1, 1, "h2", "G", 2020, "12.00", 2),
        _posting(3, 1, "h2", "G", 2021, "99.00", 2),
        _posting(2, 2, "h1", "Y", 2021, "50.00", 2),
    ]
    schema = SCHEMAS["gift_ledger"]
    root = tempfile.mkdtemp(prefix="ledger-stream-")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{landing}/part=1")
    run_ledger_totals(spark, landing, out, files_per_batch=1)
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(f"{landing}/part=2")
    got = run_ledger_totals(spark, landing, out, files_per_batch=1).collect()
    want = _batch_totals(spark.createDataFrame(first + second, schema))
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == want
    assert want[("h2", 2020)] == (Decimal("12.00"), Decimal("0.00"), Decimal("12.00"), 1)
    assert ("h1", 2020) in want and want[("h1", 2020)][3] == 1
    # A rerun with nothing new changes nothing.
    assert sorted(map(tuple, fy_totals(spark, out).collect())) == sorted(map(tuple, got))


def test_contact_stream_drops_repeated_deliveries(spark):
    # Made-up contact reports for the test; report 1 is delivered twice.
    schema = SCHEMAS["contact_reports"]
    day = dt.datetime(2020, 5, 1, 9, 30)
    rows = [
        (1, "p1", "a1", "V", day, None, "x"),
        (1, "p1", "a1", "V", day, None, "x"),
        (2, "p1", None, "V", day.replace(hour=15), None, None),
        (3, "p1", "a2", None, day, None, None),
    ]
    root = tempfile.mkdtemp(prefix="contact-stream-")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    spark.createDataFrame(rows[:2], schema).coalesce(1).write.parquet(f"{landing}/part=1")
    run_contact_counts(spark, landing, out, files_per_batch=1)
    spark.createDataFrame(rows[1:], schema).coalesce(1).write.parquet(f"{landing}/part=2")
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in run_contact_counts(spark, landing, out, 1).collect()}
    assert got == {("p1", "V", dt.date(2020, 5, 1)): (2, 1), ("p1", None, dt.date(2020, 5, 1)): (1, 1)}
