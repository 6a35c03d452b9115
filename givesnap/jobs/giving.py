"""Giving queries over the gift ledger of a data folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from givesnap.config import RunParams
from givesnap.plans import giving as G
from givesnap.session import run_path, work_path
from givesnap.sources.ledger import ingest_ledger, read_ledger
from givesnap.sources.ledger_merge import merge_ledger_postings
from givesnap.sources.tables import read_table


def _tag(data_dir: str) -> str:
    return hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:10]


def _p(training_fy: int) -> RunParams:
    return RunParams(training_fy=training_fy)


def ingest_gift_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, collapse re-postings and write the clean ledger by fiscal year."""
    out = out_dir or run_path(spark, "ingest_gift_ledger")
    return ingest_ledger(read_table(spark, data_dir, "gift_ledger"), out)


def ledger_incremental_merge(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert the pending posting days into the clean ledger table and return it."""
    out = table_dir or work_path(spark, "ledger_incremental_merge", _tag(data_dir))
    return merge_ledger_postings(read_table(spark, data_dir, "gift_ledger"), out)


def daf_tagged_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.daf_tagged_ledger(read_ledger(spark, data_dir))


def receipt_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.receipt_totals(read_ledger(spark, data_dir))


def planned_gift_totals(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    return G.planned_gift_totals(read_ledger(spark, data_dir), _p(training_fy))


def later_pledge_payments(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    return G.later_pledge_payments(read_ledger(spark, data_dir), _p(training_fy))


def pledge_balance_at_cutoff(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    pledges = read_table(spark, data_dir, "pledge_balances")
    return G.pledge_balance_at_cutoff(read_ledger(spark, data_dir), pledges, _p(training_fy))


def first_giving_year(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    return G.first_giving_year(read_ledger(spark, data_dir), _p(training_fy))


def largest_gift(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    return G.largest_gift(read_ledger(spark, data_dir), _p(training_fy))


def lifetime_giving(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    return G.lifetime_giving(read_ledger(spark, data_dir), _p(training_fy))


def giving_breadth(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    return G.giving_breadth(read_ledger(spark, data_dir), _p(training_fy))


def payment_mix(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    return G.payment_mix(read_ledger(spark, data_dir), _p(training_fy))


def kind_counts(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    return G.kind_counts(read_ledger(spark, data_dir), _p(training_fy))


def daf_giving(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    return G.daf_giving(read_ledger(spark, data_dir), _p(training_fy))


def yearly_giving(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    return G.yearly_giving(read_ledger(spark, data_dir), _p(training_fy))


def target_giving(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    return G.target_giving(read_ledger(spark, data_dir), _p(training_fy))


def donor_status(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    return G.donor_status(read_ledger(spark, data_dir), _p(training_fy))


def loyalty_segment(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    return G.loyalty_segment(read_ledger(spark, data_dir), _p(training_fy))


def segment_target_summary(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    """Households per loyalty segment at T and their giving in the two label years."""
    constituents = read_table(spark, data_dir, "constituents")
    return G.segment_target_summary(constituents, read_ledger(spark, data_dir), _p(training_fy))
