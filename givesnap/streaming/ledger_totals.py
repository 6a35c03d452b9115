"""Running giving totals per household and fiscal year from streamed postings.

Postings of one ledger allocation (tx_number, tx_sequence) can arrive more
than once: exact repeats and re-postings with a later posted_at. A streaming
aggregation keyed by the allocation keeps the winning posting, by the same rule
as the batch ledger cleaning. Each micro-batch logs the winners of the
allocations it touched; the totals take every allocation's best logged winner.
The result therefore does not depend on arrival order or on how the stream is
cut into batches.

State is one small row per allocation, spread over the state store by the
allocation key; a household with many postings costs nothing extra there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from givesnap.plans import giving as G
from givesnap.session import ensure_checkpoint_dir, use_rocksdb_state
from givesnap.sources.ledger import LEDGER_COLUMNS, LEDGER_KEY, valid_rows
from givesnap.sources.tables import SCHEMAS


def ranked_posting() -> Column:
    """A posting as a struct whose smallest value is the winner: latest posted_at, then the larger credit.

    The other columns follow in the ledger's order and settle what is still tied.
    """
    rest = [c for c in LEDGER_COLUMNS if c not in (*LEDGER_KEY, "posted_at", "hh_recognition_credit")]
    return F.struct(
        F.col("posted_at").isNull().alias("untimed"),
        (-F.unix_micros(F.col("posted_at").cast("timestamp"))).alias("recency"),
        (-F.col("hh_recognition_credit")).alias("debit"),
        *rest,
    )


def winning_postings(postings: DataFrame) -> DataFrame:
    """The winner of every allocation, from a stream or a table of raw ledger postings."""
    return valid_rows(postings).groupBy(*LEDGER_KEY).agg(F.min(ranked_posting()).alias("winner"))


def start_ledger_totals(spark: SparkSession, landing_dir: str, out_dir: str,
                        files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream from landing_dir; state and the log of winners live under out_dir.

    files_per_batch bounds a micro-batch; without it a batch takes all files that have arrived.
    """
    ensure_checkpoint_dir(spark)
    use_rocksdb_state(spark)
    source = spark.readStream.schema(SCHEMAS["gift_ledger"])
    if files_per_batch:
        source = source.option("maxFilesPerTrigger", files_per_batch)

    def log(batch: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own partition makes a replayed batch idempotent.
        batch.write.mode("overwrite").parquet(f"{out_dir}/winners/batch_id={batch_id}")

    writer = (
        winning_postings(source.parquet(landing_dir))
        .writeStream.foreachBatch(log)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .outputMode("update")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def fy_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Totals per household and fiscal year over the latest winner of every allocation."""
    schema = winning_postings(spark.createDataFrame([], SCHEMAS["gift_ledger"])).schema
    log = spark.read.schema(schema).parquet(f"{out_dir}/winners")
    latest = log.groupBy(*LEDGER_KEY).agg(F.min("winner").alias("winner")).select("winner.*")
    credit = -F.col("debit")

    def total(counted: Column) -> Column:
        return F.sum(F.when(counted, credit).otherwise(0)).cast(G.MONEY_SUM)

    return (
        latest.filter(G.fy().isNotNull())
        .groupBy("household_id", "fiscal_year")
        .agg(
            total(G.kind() != "P").alias("cash"),
            total(G.kind() == "P").alias("pledge"),
            total(G.kind() != "Y").alias("ngc"),
            F.count("*").alias("rows"),
        )
    )


def run_ledger_totals(spark: SparkSession, landing_dir: str, out_dir: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Process everything in landing_dir (resuming from out_dir's checkpoint) and read the totals."""
    start_ledger_totals(spark, landing_dir, out_dir, files_per_batch).awaitTermination()
    return fy_totals(spark, out_dir)
