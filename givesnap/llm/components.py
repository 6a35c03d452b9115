"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from givesnap.session import checkpointed


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links(a, b); a component is named by its smallest node.

    Large-star and small-star steps alternate: each node hands its neighbours
    to the smallest node it knows, first the larger neighbours, then the
    smaller ones. The number of links never grows, and every component ends as
    a star around its smallest node, long chains included. Nulls and self-links
    are left out.
    """
    edges = checkpointed(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _smallest(both).withColumn("least", F.least("a", "least"))
        edges = both.join(least, "a").filter("b > a and b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        joined = edges.join(_smallest(edges), "a")
        edges = checkpointed(
            joined.filter("b <> least")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(joined.select("a", F.col("least").alias("b")))
            .distinct()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component"))
    )
