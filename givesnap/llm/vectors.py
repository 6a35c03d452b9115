"""What the vector searches share: usable rows, queries, and merging of top lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_EVERY = 100


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vec, dim) of the rows with an id and a vector of finite numbers.

    Null and empty vectors, and vectors that hold a null, NaN or infinity, are
    left out. Rows that repeat stay: each is a candidate of its own.
    """
    x = F.col("embedding").cast("array<double>")
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.select("vec_id", x.alias("vec"), F.size("embedding").alias("dim")).filter(
        F.col("vec_id").isNotNull() & (F.col("dim") > 0) & ~odd
    )


def queries(rows: DataFrame) -> DataFrame:
    """(query_id, query) for each vec_id divisible by 100; of rows that repeat an id, the smallest vector asks."""
    every = rows.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return every.groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vec").alias("query"))


def part_of(vec_id: str, parts: Column) -> Column:
    """A part from 0 to parts - 1 for each row, by its id."""
    return F.pmod(F.xxhash64(vec_id), parts).cast("int")


def merge_top(found: DataFrame, k: int, order: Column, parts: int, fan_in: int = 32) -> DataFrame:
    """The k best rows of each query_id, ranked from 1, out of lists found in `parts` parts.

    Lists merge as a tree: fan_in parts at a time keep their k best, until one
    list is left. order ranks the score; ties go to the smaller vec_id.
    """
    while True:
        parts = -(-parts // fan_in)
        found = found.withColumn("part", F.floor(F.col("part") / fan_in).cast("int"))
        best = Window.partitionBy("query_id", "part").orderBy(order, "vec_id")
        found = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        if parts <= 1:
            return found.select("query_id", "rank", "vec_id", "score")
        found = found.drop("rank")
