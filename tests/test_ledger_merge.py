"""The day-by-day ledger upsert equals the one-shot ingestion, however the
days are grouped into runs, and a repeated run changes nothing."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from givesnap.sources.ledger import clean_ledger
from givesnap.sources.ledger_merge import last_committed_day, merge_ledger_postings
from givesnap.sources.tables import read_table
from tests.compare import spark_rows


def test_merge_in_steps_equals_ingestion(spark, data_root):
    raw = read_table(spark, f"{data_root}/odd", "gift_ledger")
    want = spark_rows(clean_ledger(raw))
    table = tempfile.mkdtemp(prefix="ledger-merge-")
    merge_ledger_postings(raw.filter(F.col("posted_at") < "2010-01-01"), table)
    first = last_committed_day(spark, table)
    merge_ledger_postings(raw.filter(F.col("posted_at") < "2012-01-01"), table)
    assert last_committed_day(spark, table) > first
    got = merge_ledger_postings(raw, table)
    assert spark_rows(got) == want
    again = merge_ledger_postings(raw, table)
    assert spark_rows(again) == want


def test_late_postings_are_merged(spark, data_root):
    raw = read_table(spark, f"{data_root}/odd", "gift_ledger").filter(F.dayofyear("posted_at") <= 3)
    table = tempfile.mkdtemp(prefix="ledger-merge-")
    # A first delivery that lacks part of most days, and a posting without a time in the second.
    early = raw.filter(F.col("tx_number") % 3 != 0)
    untimed = raw.filter(F.col("household_id").isNotNull()).limit(1).withColumns(
        {"tx_number": F.lit(-1).cast("long"), "posted_at": F.lit(None).cast("timestamp_ntz")}
    )
    grown = spark.createDataFrame(raw.unionByName(untimed).collect(), raw.schema).coalesce(1)
    assert spark_rows(merge_ledger_postings(early, table)) == spark_rows(clean_ledger(early))
    assert spark_rows(merge_ledger_postings(grown, table)) == spark_rows(clean_ledger(grown)) != spark_rows(clean_ledger(early))
