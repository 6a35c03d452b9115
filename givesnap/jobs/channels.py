"""Constituent, household and contact-channel queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from givesnap.config import RunParams
from givesnap.plans import channels as C
from givesnap.session import run_path
from givesnap.sources.tables import read_table


def _p(training_fy: int) -> RunParams:
    return RunParams(training_fy=training_fy)


def household_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.household_spine(read_table(spark, data_dir, "constituents"))


def children_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.children_counts(read_table(spark, data_dir, "constituents"))


def validate_constituents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the report of failing constituent rows and return it."""
    out = out_dir or run_path(spark, "validate_constituents")
    report = C.validate_constituents(read_table(spark, data_dir, "constituents"))
    report.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def household_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.household_audit(read_table(spark, data_dir, "constituents"))


def lump_rare_levels(spark: SparkSession, data_dir: str, column: str = "household_city", min_count: int = 30) -> DataFrame:
    return C.lump_rare_levels(read_table(spark, data_dir, "constituents"), column, "id_number", min_count)


def partial_date_fiscal_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.partial_date_fiscal_years(read_table(spark, data_dir, "contact_points"))


def address_flags(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    return C.address_flags(
        read_table(spark, data_dir, "constituents"), read_table(spark, data_dir, "contact_points"), _p(training_fy)
    )


def phone_flags(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    return C.phone_flags(
        read_table(spark, data_dir, "constituents"), read_table(spark, data_dir, "contact_points"), _p(training_fy)
    )


def email_flags(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    return C.email_flags(
        read_table(spark, data_dir, "constituents"), read_table(spark, data_dir, "contact_points"), _p(training_fy)
    )


def employed_flag(spark: SparkSession, data_dir: str, training_fy: int = 2019) -> DataFrame:
    return C.employed_flag(
        read_table(spark, data_dir, "constituents"), read_table(spark, data_dir, "contact_points"), _p(training_fy)
    )


def household_contact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.household_contact_dedup(read_table(spark, data_dir, "contact_points"))
