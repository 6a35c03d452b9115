"""Daily contact-report counts per person and type from streamed reports.

A report delivered more than once is dropped by a streaming de-duplication
on report_id, whose state (one key per report) is checkpointed. Each
micro-batch's new reports are logged under their batch id; the daily counts
are one grouped aggregation over the log, with the distinct authors counted
exactly there, since a streaming aggregation cannot count distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from givesnap.session import ensure_checkpoint_dir, use_rocksdb_state
from givesnap.sources.tables import SCHEMAS

LOG_SCHEMA = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("id_number", T.StringType()),
    T.StructField("contact_type", T.StringType()),
    T.StructField("contact_day", T.DateType()),
    T.StructField("author_id", T.StringType()),
])


def new_reports(reports: DataFrame) -> DataFrame:
    """Reports seen for the first time, reduced to the counted columns."""
    return reports.dropDuplicates(["report_id"]).select(
        "report_id", "id_number", "contact_type",
        F.to_date("contact_date").alias("contact_day"), "author_id",
    )


def start_contact_counts(spark: SparkSession, landing_dir: str, out_dir: str,
                         files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream from landing_dir; files_per_batch bounds a micro-batch, which else takes all files that have arrived."""
    ensure_checkpoint_dir(spark)
    use_rocksdb_state(spark)
    source = spark.readStream.schema(SCHEMAS["contact_reports"])
    if files_per_batch:
        source = source.option("maxFilesPerTrigger", files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/reports/batch_id={batch_id}")

    writer = (
        new_reports(source.parquet(landing_dir))
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Reports and distinct authors per person, contact type and day."""
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{out_dir}/reports")
    return log.groupBy("id_number", "contact_type", "contact_day").agg(
        F.countDistinct("report_id").alias("reports"),
        F.countDistinct("author_id").alias("authors"),
    )


def run_contact_counts(spark: SparkSession, landing_dir: str, out_dir: str,
                       files_per_batch: int | None = None) -> DataFrame:
    start_contact_counts(spark, landing_dir, out_dir, files_per_batch).awaitTermination()
    return daily_counts(spark, out_dir)
