"""Incremental upsert of ledger postings into the clean ledger table.

Postings are taken in batches by the calendar day of posted_at, oldest
first. A run commits every pending day as its own partition of the batch
area (posting_day=D); overwriting a day's partition replaces it, so a day
committed twice holds the same rows. The run then upserts those days into
the ledger table keyed by (tx_number, tx_sequence): per key the stored row
is replaced by an incoming one with a later posted_at, or an equal posted_at
and a larger credit, which is the ingestion rule, so exact repeats change
nothing and the table equals the batch ingestion whatever the batch sizes.

The table is versioned: each run writes version n + 1 from version n and the
pending days, with a record of every day merged so far, then points the
_current file at it. A run stopped at any step leaves the previous version and
its record in place, and the next run redoes what they lack.

A day is pending if its rows differ in number or digest from those recorded for
it, so postings that arrive late for an earlier or a partly delivered day are
merged like those of a new day.

A daily run merges one day. A backfill of many days merges them in one job
instead of one job per day, since the upsert result is the same whatever the
grouping.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from givesnap.session import path_exists, read_text, write_text
from givesnap.sources.ledger import LEDGER_COLUMNS, latest_postings, valid_rows
from givesnap.sources.tables import SCHEMAS

# The ledger's columns plus the posting day that partitions the batch area.
BATCH_SCHEMA = T.StructType([*SCHEMAS["gift_ledger"].fields, T.StructField("posting_day", T.DateType())])
# The batch of postings without a posted_at, before any real one.
UNTIMED = date(1600, 1, 1)
# One row per merged posting day.
DAYS_SCHEMA = "posting_day date, n_rows bigint, digest decimal(38,0)"


def current_version(spark, table_dir: str) -> int:
    text = read_text(spark, f"{table_dir}/_current")
    return int(text.strip()) if text else 0


def read_merged_ledger(spark, table_dir: str) -> DataFrame:
    """The ledger table as of its current version (empty before the first run)."""
    v = current_version(spark, table_dir)
    if v == 0:
        return spark.createDataFrame([], SCHEMAS["gift_ledger"])
    return spark.read.schema(SCHEMAS["gift_ledger"]).parquet(f"{table_dir}/v={v}").select(*LEDGER_COLUMNS)


def merged_days(spark, table_dir: str) -> dict[date, tuple]:
    """What the current version has merged: per posting day the number of rows and their digest."""
    path = f"{table_dir}/merged_days/v={current_version(spark, table_dir)}"
    if not path_exists(spark, path):
        return {}
    return {day: tuple(rest) for day, *rest in spark.read.schema(DAYS_SCHEMA).parquet(path).collect()}


def last_committed_day(spark, table_dir: str) -> str | None:
    days = merged_days(spark, table_dir)
    return max(days).isoformat() if days else None


def posting_day() -> Column:
    """The calendar day of posted_at; postings without one form the earliest batch."""
    return F.coalesce(F.to_date("posted_at"), F.lit(UNTIMED))


def posting_days(raw: DataFrame) -> dict[date, tuple]:
    """Per posting day, the number of valid rows and a digest that changes with any value in them."""
    values = [c for name in LEDGER_COLUMNS for c in (F.isnull(name), F.col(name))]
    days = valid_rows(raw).groupBy(posting_day().alias("posting_day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.xxhash64(*values).cast("decimal(20,0)")).cast("decimal(38,0)").alias("digest")
    )
    return {day: tuple(rest) for day, *rest in days.collect()}


def merge_ledger_postings(raw: DataFrame, table_dir: str) -> DataFrame:
    """Commit and upsert the posting days of raw that are new or changed,."""
    spark = raw.sparkSession
    merged, found = merged_days(spark, table_dir), posting_days(raw)
    days = sorted(day for day in found if merged.get(day) != found[day])
    if days:
        pending = F.col("posting_day").isin(days)
        (
            valid_rows(raw)
            .withColumn("posting_day", posting_day())
            .filter(pending)
            .hint("rebalance", "posting_day")  # one file per day, not one per day and task
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("posting_day")
            .parquet(f"{table_dir}/batches")
        )
        committed = spark.read.schema(BATCH_SCHEMA).parquet(f"{table_dir}/batches").filter(pending).select(*LEDGER_COLUMNS)
        v = current_version(spark, table_dir)
        ledger = latest_postings(read_merged_ledger(spark, table_dir).unionByName(committed))
        ledger.write.mode("overwrite").parquet(f"{table_dir}/v={v + 1}")
        merged |= {day: found[day] for day in days}
        record = spark.createDataFrame([(day, *rest) for day, rest in merged.items()], DAYS_SCHEMA)
        record.coalesce(1).write.mode("overwrite").parquet(f"{table_dir}/merged_days/v={v + 1}")
        write_text(spark, f"{table_dir}/_current", f"{v + 1}\n")
    return read_merged_ledger(spark, table_dir)
