"""Approximate nearest neighbours by an adaptive scan of dimensions.

Vectors are dealt into lists around centres, and a query probes the lists with
the nearest centres. Inside a list, vectors are rotated at random and read in
column blocks. After each block a hypothesis test compares the distance so far
with the k-th best distance found: a candidate that can hardly come below it is
dropped before its other columns are read. Those that stay are measured exactly
on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from givesnap.llm import vectors
from givesnap.llm.tables import read

#: Rows the centres are fitted on, at most.
SAMPLE = 20_000
#: How many standard errors a partial distance may be above the bound before its candidate is dropped.
CONFIDENCE = 2.1
COLUMNS = 8
#: Copies of queries that one task sends to the lists, about.
QUERY_COPIES = 100_000


def fit_centres(sample: np.ndarray, lists: int, steps: int = 10) -> np.ndarray:
    """Centres of the sample by Lloyd's steps from evenly spaced rows."""
    centres = sample[np.linspace(0, len(sample) - 1, min(lists, len(sample))).astype(int)]
    for _ in range(steps):
        near = nearest(sample, centres, 1)[:, 0]
        counts = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, sample)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def nearest(vecs: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """The n nearest centres of each vector."""
    far = (centres**2).sum(axis=1) - 2 * vecs @ centres.T
    return np.argpartition(far, n - 1, axis=1)[:, :n] if n < len(centres) else np.tile(np.arange(len(centres)), (len(vecs), 1))


def rotation(dim: int) -> np.ndarray:
    """A random rotation; the same for the same number of dimensions."""
    return np.linalg.qr(np.random.default_rng(dim).normal(size=(dim, dim)))[0]


def scan(query: np.ndarray, blocks: list[np.ndarray], k: int) -> np.ndarray:
    """Rows that may be among the k nearest to a rotated query. blocks: the rotated rows in column blocks."""
    rows, dim, done = len(blocks[0]), len(query), 0
    parts = np.split(query, np.cumsum([b.shape[1] for b in blocks])[:-1])
    first = np.arange(min(rows, 4 * k))
    bound = np.inf
    if rows > len(first):
        full = sum(((b[first] - q) ** 2).sum(axis=1) for b, q in zip(blocks, parts, strict=True))
        bound = np.partition(full, k - 1)[k - 1]
    alive, far = np.arange(rows), np.zeros(rows)
    for block, part in zip(blocks, parts, strict=True):
        far = far + ((block[alive] - part) ** 2).sum(axis=1)
        done += len(part)
        slack = (1 + CONFIDENCE / np.sqrt(done)) ** 2 if done < dim else 1 + 1e-9
        stay = far * (dim / done) <= bound * slack
        alive, far = alive[stay], far[stay]
    if len(alive) > k:  # with all that tie with the k-th
        alive = alive[far <= np.partition(far, k - 1)[k - 1] * (1 + 1e-9)]
    return alive


def search_list(asked: pd.DataFrame, held: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest of a list's rows for each query that probes it."""
    ids_found, far_found, asked_found = [], [], []
    if len(asked) and len(held):
        vecs, ids = np.stack(held["vec"].to_numpy()), held["vec_id"].to_numpy()
        turn = rotation(vecs.shape[1])
        turned = vecs @ turn
        blocks = [np.ascontiguousarray(turned[:, i : i + COLUMNS]) for i in range(0, turned.shape[1], COLUMNS)]
        for query, vec in zip(asked["query_id"], asked["query"], strict=True):
            at = scan(vec @ turn, blocks, k + 1)  # one more, for the query's own row
            at = at[ids[at] != query]
            far = np.sqrt(((vecs[at] - vec) ** 2).sum(axis=1))
            best = np.lexsort((ids[at], far))[:k]
            ids_found.append(ids[at[best]])
            far_found.append(far[best])
            asked_found.append(np.full(len(best), query))
    joined = lambda parts: np.concatenate(parts) if parts else np.zeros(0)
    found = pd.DataFrame({"query_id": joined(asked_found), "vec_id": joined(ids_found), "score": joined(far_found)})
    return found.assign(part=held["list"].iloc[0] if len(held) else 0)


def near_neighbours(embeddings: DataFrame, k: int = 10, probe: float = 0.65, list_rows: int = 8192) -> DataFrame:
    """(query_id, rank, vec_id, score): about the k nearest rows by Euclidean distance for every hundredth vec_id.

    probe: the share of the lists that a query reads. Zero vectors take no part,
    nor do vectors of another length than most. All rows are indexed; the
    centres are fitted on at most SAMPLE of them, taken by hash. A list of more
    than list_rows rows is searched in slices, each in a group of its own.
    Queries repeat no id; other rows may. See vectors.usable for odd rows.
    """
    rows = vectors.usable(embeddings).filter(F.exists("vec", lambda v: v != 0))
    sizes = sorted((r["count"], r["dim"]) for r in rows.groupBy("dim").count().collect())
    count, dim = sizes[-1] if sizes else (0, 0)
    rows = rows.filter(F.col("dim") == dim)
    sample = [r[0] for r in rows.orderBy(F.xxhash64("vec_id"), "vec").select("vec").limit(SAMPLE).collect()]
    lists = min(1024, max(1, int(count**0.5)))
    centres = fit_centres(np.array(sample), lists) if sample else np.zeros((1, 1))

    def dealt(column: str, n: int):
        def to_lists(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                if len(frame):
                    yield frame.assign(lists=list(nearest(np.stack(frame[column].to_numpy()), centres, n)))

        return to_lists

    # Spark repeats a row for each of its lists, one at a time; a batch that held them all would outgrow a task's memory.
    each = F.explode("lists").alias("list")
    held = rows.select("vec_id", "vec").mapInPandas(dealt("vec", 1), "vec_id long, vec array<double>, lists array<int>")
    held = held.select("vec_id", "vec", each)
    probes = max(1, round(probe * len(centres)), min(len(centres), 8))
    asking = vectors.queries(rows).repartition(1 + count * probes // QUERY_COPIES // vectors.QUERY_EVERY, "query_id")
    asked = asking.mapInPandas(dealt("query", probes), "query_id long, query array<double>, lists array<int>")
    asked = asked.select("query_id", "query", each)
    slices = held.groupBy("list").count().select("list", F.ceil(F.col("count") / list_rows).cast("int").alias("slices"))
    slices = F.broadcast(slices)  # a row per list; left alone, Spark may take the queries for the smaller side, before they are repeated
    every = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    left = asked.join(slices, "list").select("query_id", "query", F.col("list").alias("of_list"), every.alias("of_slice"))
    right = held.join(slices, "list").withColumn("slice", vectors.part_of("vec_id", F.col("slices")))
    found = (
        left.groupBy("of_list", "of_slice")
        .cogroup(right.groupBy("list", "slice"))
        .applyInPandas(lambda a, b: search_list(a, b, k), "query_id long, vec_id long, score double, part int")
    )
    return vectors.merge_top(found, k, F.asc("score"), len(centres))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the ten nearest embeddings of every hundredth one."""
    return near_neighbours(read(spark, data_dir, "embeddings"))
