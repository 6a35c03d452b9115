"""Gift ledger ingestion: validity rules, collapsing re-postings, the clean table.

The raw ledger holds exact repeated rows and re-postings of one allocation
(tx_number, tx_sequence) with a later posted_at and a changed credit. The
clean ledger keeps, per allocation, the valid row with the latest posted_at;
among rows tied on posted_at the larger credit wins. Invalid rows are kept
aside with a reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from givesnap.config import CODES
from givesnap.sources.tables import SCHEMAS, read_table
from givesnap.session import path_exists, withdraw, write_text

LEDGER_KEY = ("tx_number", "tx_sequence")
LEDGER_COLUMNS = tuple(f.name for f in SCHEMAS["gift_ledger"].fields)


def invalid_reason(kinds: tuple[str, ...] = CODES.ledger_kinds) -> Column:
    """Why a ledger row is unusable, or NULL when it is valid (first failing rule)."""
    return (
        F.when(F.col("household_id").isNull(), F.lit("missing household_id"))
        .when(F.col("date_of_record").isNull(), F.lit("missing date_of_record"))
        .when(F.col("hh_recognition_credit").isNull(), F.lit("missing hh_recognition_credit"))
        .when(
            F.col("tx_gypm_ind").isNull() | ~F.col("tx_gypm_ind").isin(*kinds),
            F.lit("unknown tx_gypm_ind"),
        )
    )


def valid_rows(raw: DataFrame) -> DataFrame:
    """Rows that pass every validity rule."""
    return raw.filter(invalid_reason().isNull())


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Rows that fail a rule, each with the reason."""
    return raw.withColumn("reason", invalid_reason()).filter(F.col("reason").isNotNull())


def posting_order() -> list[Column]:
    # Latest posting first; ties on posted_at go to the larger credit. The
    # remaining columns only make the choice among other tied rows repeatable.
    rest = [c for c in LEDGER_COLUMNS if c not in (*LEDGER_KEY, "posted_at", "hh_recognition_credit")]
    return [F.col("posted_at").desc(), F.col("hh_recognition_credit").desc()] + [
        F.col(c).asc_nulls_first() for c in rest
    ]


def latest_postings(valid: DataFrame) -> DataFrame:
    """One row per (tx_number, tx_sequence): the winning posting.

    A row_number top-1 lets Spark cut each key to one row inside every map
    task before the shuffle, so repeats cost nothing downstream.
    """
    w = Window.partitionBy(*LEDGER_KEY).orderBy(*posting_order())
    return (
        valid.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
        .select(*LEDGER_COLUMNS)
    )


def clean_ledger(raw: DataFrame) -> DataFrame:
    """The ledger every giving feature reads: valid rows, latest posting per key."""
    return latest_postings(valid_rows(raw))


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ledger extract and clean it (without writing anything)."""
    return clean_ledger(read_table(spark, data_dir, "gift_ledger"))


def ingest_ledger(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the quarantine and the clean ledger partitioned by fiscal_year.

    Both writes overwrite what a previous, possibly interrupted, run left, so
    rerunning gives the same rows and never a key twice. A _COMMITTED marker
    is written last; readers can check it before trusting the folder.
    """
    spark = raw.sparkSession
    withdraw(spark, f"{out_dir}/_COMMITTED")
    quarantine_rows(raw).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    (
        clean_ledger(raw)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("fiscal_year")
        .parquet(f"{out_dir}/ledger")
    )
    write_text(spark, f"{out_dir}/_COMMITTED", "ledger\n")
    return read_clean_ledger(spark, f"{out_dir}/ledger")


def read_clean_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read a clean ledger folder written by ingest_ledger, in the extract's column order."""
    if not path_exists(spark, ledger_dir):
        raise FileNotFoundError(ledger_dir)
    return spark.read.schema(SCHEMAS["gift_ledger"]).parquet(ledger_dir).select(*LEDGER_COLUMNS)
