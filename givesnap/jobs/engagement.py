"""Engagement queries: gift clubs, activities, committees and events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from givesnap.config import CODES, RunParams
from givesnap.plans import engagement as N
from givesnap.sources.tables import Tables


def _p(training_fy: int) -> RunParams:
    return RunParams(training_fy=training_fy)


def club_summary(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    t = Tables(spark, data_dir)
    return N.club_summary(t.constituents, t.engagements, _p(training_fy))


def activity_summary(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    t = Tables(spark, data_dir)
    return N.activity_summary(t.constituents, t.engagements, _p(training_fy))


def committee_summary(spark: SparkSession, data_dir: str, training_fy: int = 2019,
                      leading: Sequence[str] = CODES.leadership_committees) -> DataFrame:
    """Committee service per household; every role on a committee in `leading` counts as leadership."""
    t = Tables(spark, data_dir)
    return N.committee_summary(t.constituents, t.engagements, _p(training_fy), leading)


def event_summary(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    t = Tables(spark, data_dir)
    return N.event_summary(t.constituents, t.event_registrations, _p(training_fy))


def event_engagement_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return N.event_engagement_by_year(t.constituents, t.event_registrations, RunParams())
