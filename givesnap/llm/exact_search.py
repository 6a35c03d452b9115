"""Exact top-k search by integer inner product, in tiles.

Queries and candidates are dealt into blocks. Each pair of blocks is one matrix
product, of which only the best k candidates of each query leave the task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from givesnap.llm import vectors
from givesnap.llm.tables import read

SCALE = 1024


def top_of_tile(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= least)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _integers(vecs: pd.Series) -> np.ndarray:
    return np.floor(SCALE * np.stack(vecs.to_numpy()))


def search_tile(asked: pd.DataFrame, held: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows of one tile for each query that isn't the row itself."""
    out = []
    if len(asked) and len(held):
        q, c, ids = _integers(asked["query"]), _integers(held["vec"]), held["vec_id"].to_numpy()
        if np.abs(q).max() * np.abs(c).max() * q.shape[1] >= 2**53:  # beyond what doubles hold exactly
            q, c = q.astype(np.int64), c.astype(np.int64)
        for i in range(0, len(q), 256):
            for query, row in zip(asked["query_id"].to_numpy()[i : i + 256], q[i : i + 256] @ c.T, strict=True):
                others = np.flatnonzero(ids != query)
                best = others[top_of_tile(row[others], ids[others], k)]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": row[best].astype(np.int64)}))
    found = pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    return found.assign(part=held["tile"].iloc[0] if len(held) else 0)


def top_inner_products(embeddings: DataFrame, k: int = 10, tile: int = 8192, block: int = 16384) -> DataFrame:
    """(query_id, rank, vec_id, score): for every hundredth vec_id, the k rows of highest inner product.

    Components count as floor(1024 * x), so scores are exact integers; they
    must fit 64 bits. Queries meet vectors of their own length only. All rows
    come back where there are fewer than k. See vectors.usable for odd rows.
    """
    rows = vectors.usable(embeddings)
    asked = vectors.queries(rows)
    tiles = max(1, -(-rows.count() // tile))
    blocks = max(1, -(-asked.count() // block))
    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = asked.select(
        "query_id",
        "query",
        F.size("query").alias("of_dim"),
        vectors.part_of("query_id", F.lit(blocks)).alias("of_block"),
        every(tiles).alias("of_tile"),
    )
    right = rows.withColumn("tile", vectors.part_of("vec_id", F.lit(tiles))).withColumn("block", every(blocks))
    found = (
        left.groupBy("of_dim", "of_block", "of_tile")
        .cogroup(right.groupBy("dim", "block", "tile"))
        .applyInPandas(lambda a, b: search_tile(a, b, k), "query_id long, vec_id long, score long, part int")
    )
    return vectors.merge_top(found, k, F.desc("score"), tiles)


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest integer inner products of every hundredth embedding with all others."""
    return top_inner_products(read(spark, data_dir, "embeddings"))
