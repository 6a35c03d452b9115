"""Declared schemas of the raw advancement extracts and their reader.

Every table is read with its declared schema, so a file with a drifted type
fails at the scan instead of silently changing results downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from givesnap.session import files_tag, table_path

S, L, I, TS, D = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampNTZType(), T.DateType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "constituents": _schema(
        ("id_number", S), ("household_id", S), ("report_name", S), ("person_or_org", S),
        ("record_status_code", S), ("household_record", S), ("institutional_suffix", S),
        ("first_year", S), ("degrees_concat", S), ("program_group", S), ("household_city", S),
        ("household_state", S), ("household_country", S), ("household_continent", S),
        ("birth_dt", S), ("date_added", TS), ("pref_addr_type_code", S),
        ("children_count", I), ("children_univ_count", I),
    ),
    "gift_ledger": _schema(
        ("tx_number", L), ("tx_sequence", I), ("household_id", S), ("pledge_number", L),
        ("tx_gypm_ind", S), ("transaction_type", S), ("associated_code", S), ("payment_type", S),
        ("allocation_code", S), ("date_of_record", TS), ("fiscal_year", I),
        ("hh_recognition_credit", MONEY), ("legal_amount", MONEY), ("af_flag", S),
        ("cru_flag", S), ("posted_at", TS),
    ),
    "pledge_balances": _schema(
        ("pledge_number", L), ("pledge_amount", MONEY), ("remaining_balance", MONEY),
        ("balance_as_of", D),
    ),
    "contact_points": _schema(
        ("record_id", L), ("id_number", S), ("channel", S), ("type_code", S), ("status_code", S),
        ("start_dt", S), ("stop_dt", S), ("date_added", TS), ("date_modified", TS),
    ),
    "prospect_programs": _schema(
        ("prospect_id", L), ("id_number", S), ("program_code", S), ("active_ind", S),
        ("start_date", TS), ("stop_date", TS), ("date_added", TS), ("date_modified", TS),
    ),
    "evaluations": _schema(
        ("evaluation_id", L), ("id_number", S), ("prospect_id", L), ("evaluation_type", S),
        ("evaluation_date", TS), ("active_ind", S), ("rating_code", S), ("rating_desc", S),
        ("date_modified", TS),
    ),
    "assignments": _schema(
        ("assignment_id", L), ("prospect_id", L), ("id_number", S), ("officer_id", S),
        ("assignment_type", S), ("active_ind", S), ("start_dt", D), ("stop_dt", D),
    ),
    "staff_officers": _schema(
        ("officer_id", S), ("report_name", S), ("team", S), ("start_dt", D), ("stop_dt", D),
    ),
    "contact_reports": _schema(
        ("report_id", L), ("id_number", S), ("author_id", S), ("contact_type", S),
        ("contact_date", TS), ("prospect_id", L), ("summary", S),
    ),
    "engagements": _schema(
        ("engagement_id", L), ("id_number", S), ("kind", S), ("code", S), ("code_desc", S),
        ("status_code", S), ("role_code", S), ("start_dt", S), ("stop_dt", S),
        ("date_added", TS), ("date_modified", TS),
    ),
    "event_registrations": _schema(
        ("registration_id", L), ("event_id", L), ("master_event_id", L), ("event_name", S),
        ("event_type", S), ("event_start", TS), ("event_stop", TS),
        ("organizer_ids", T.ArrayType(S, True)), ("id_number", S),
        ("participation_status_code", S),
    ),
    "prospect_tasks": _schema(
        ("task_id", L), ("prospect_id", L), ("task_code", S), ("task_status_code", I),
        ("task_description", S), ("sched_date", TS), ("date_added", TS),
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one extract as Parquet under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def extracts_tag(spark: SparkSession, data_dir: str) -> str:
    """Names the present state of a data folder's extracts, for tables saved from them."""
    return files_tag(spark, [table_path(data_dir, name) for name in SCHEMAS])


class Tables:
    """Lazy access to the extracts of one data folder, read once per name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
