"""Global row numbering without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from givesnap.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_id", buckets: int | None = None) -> DataFrame:
    """Number rows 1..n in the given total order, in parallel.

    Rows are range-partitioned on the order and sorted inside each range;
    each row's position in its range plus the sizes of all earlier ranges
    gives its global number. Only one count per range reaches the offsets
    table, so no task ever holds more than its own range. The partitioned
    and sorted rows are checkpointed so that positions and range sizes come
    from the same materialisation.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    placed = placed.withColumn("_range", F.shiftright(F.col("_mono"), 33)).withColumn(
        "_pos", F.col("_mono").bitwiseAND(F.lit(_LOW_BITS))
    )
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range partition: bounded by the partition count, so broadcast.
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_range", "_offset")
    return (
        placed.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("long"))
        .drop("_mono", "_range", "_pos", "_offset")
    )
