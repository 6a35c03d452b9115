"""A quality classifier for graded documents.

Grades are ordered, so one score serves them all: weights of hashed tokens give
a document's score, and ordered thresholds cut the scores into grades
(cumulative-link regression). The model yields the expected grade and the
probability of the top grade, by which documents are selected.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from givesnap.llm.tables import packed, read, unpacked

#: Rated documents that the model is fitted on, at most.
SAMPLE = 10_000
BUCKETS = 1 << 18
#: Runs of letters and digits, and runs of other visible characters.
TOKEN = re.compile(r"\w+|[^\w\s]+")
TOXIC, POOR, GOOD = 0, 1, 2


def token_buckets(text: str | None) -> np.ndarray:
    """The hash buckets of the distinct tokens of a whole text.

    Two more tokens say, in eighths, how many tokens repeat the one before and
    how many are runs of several symbols.
    """
    tokens = TOKEN.findall((text or "").lower())
    found = set(tokens)
    again = sum(map(eq, tokens, tokens[1:]))
    symbols = len(re.findall(r"[^\w\s]{2,}| \| ", text or ""))
    found |= {f" again {again * 8 // max(len(tokens), 1)}", f" symbols {symbols * 8 // max(len(tokens), 1)}"}
    return np.unique(np.fromiter((zlib.crc32(t.encode("utf-8", "replace")) % BUCKETS for t in found), np.int64, len(found)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class GradeModel:
    """Shared token weights and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        """For each score, the probability of a grade above 0, above 1 and so on."""
        return _sigmoid(np.asarray(score)[:, None] - self.thresholds)


def fit_grades(buckets: list[np.ndarray], grades: np.ndarray, levels: int, steps: int = 300, rate: float = 0.05, ridge: float = 1e-4) -> GradeModel:
    """Maximum-likelihood weights and thresholds by Adam steps over all given documents.

    Thresholds start from add-one counts of the grades. Without documents, they
    stay there and every weight is zero.
    """
    shares = np.cumsum(np.bincount(grades, minlength=levels) + 1)[:-1] / (len(grades) + levels)
    model = GradeModel(np.zeros(BUCKETS), np.log(shares / (1 - shares)))
    if not len(grades):
        return model
    sizes = np.array([len(b) for b in buckets])
    at, of = np.concatenate(buckets).astype(np.int64), np.repeat(np.arange(len(buckets)), sizes)
    used, at = np.unique(at, return_inverse=True)
    params = np.concatenate([np.zeros(len(used)), model.thresholds])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    rows = np.arange(len(grades))
    for step in range(1, steps + 1):
        weights, cuts = params[: len(used)], params[len(used) :]
        score = np.bincount(of, weights[at], len(grades))
        below = np.c_[np.zeros(len(rows)), _sigmoid(cuts - score[:, None]), np.ones(len(rows))]
        high, low = below[rows, grades + 1], below[rows, grades]
        chance = np.maximum(high - low, 1e-9)
        by_score = 1 - high - low
        by_cut = np.zeros((len(rows), levels + 1))
        by_cut[rows, grades + 1] = -high * (1 - high) / chance
        by_cut[rows, grades] += low * (1 - low) / chance
        slope = np.bincount(at, by_score[of], len(used)) / len(rows) + ridge * weights
        slope = np.concatenate([slope, by_cut[:, 1:-1].mean(axis=0)])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        params = params - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        params[len(used) :] = np.maximum.accumulate(params[len(used) :])
    model.weights[used], model.thresholds = params[: len(used)], params[len(used) :]
    return model


def grade_of(quality: Column, toxic: Column) -> Column:
    """Toxic, poor or good; null where the ratings don't tell."""
    return F.when(toxic == 1, TOXIC).when((toxic == 0) & (quality == 0), POOR).when((toxic == 0) & (quality == 1), GOOD)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> GradeModel:
    """Fit the model on the rated documents, at most `sample` of them, taken by hash of doc_id.

    labels needs doc_id, quality and toxic (0 or 1). Rows without a document,
    and ratings with nulls that leave the grade open, are not used.
    """
    rated = labels.select("doc_id", grade_of(F.col("quality"), F.col("toxic")).alias("grade")).dropna()
    rated = rated.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample)

    def tokens(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            packed = [token_buckets(t).astype(np.int32).tobytes() for t in frame["text"]]
            yield pd.DataFrame({"grade": frame["grade"], "buckets": packed})

    chosen = docs.select("doc_id", "text").join(F.broadcast(rated), "doc_id")
    rows = chosen.select("grade", "text").mapInPandas(tokens, "grade int, buckets binary").collect()
    rows.sort()  # the same model whatever the order of tasks
    return fit_grades([np.frombuffer(r[1], np.int32) for r in rows], np.array([r[0] for r in rows], np.int64), GOOD + 1)


def graded(docs: DataFrame, model: GradeModel) -> DataFrame:
    """docs with `rating`: its expected grade (0 toxic to 2 good) and the probability of the top grade.

    Every row comes back; a null text is rated like an empty one. A column of
    docs named rating is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.thresholds))

    @F.pandas_udf("expected_grade double, top_probability double")
    def rate(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights, thresholds = shared.value
        for text in texts:
            scores = np.array([weights[token_buckets(t)].sum(dtype=np.float64) for t in text])
            above = GradeModel(weights, thresholds).above(scores)
            yield pd.DataFrame({"expected_grade": above.sum(axis=1), "top_probability": above[:, -1]})

    return docs.withColumn("rating", rate("text"))


def without_rejected(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents whose top-grade probability is at least `least`."""
    rows, places = packed(docs, "text")
    return unpacked(graded(rows, train(docs, labels)).filter(F.col("rating.top_probability") >= least), places)


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is good enough to train on."""
    docs = read(spark, data_dir, "documents")
    rated = graded(docs, train(docs, read(spark, data_dir, "labels"))).select("doc_id", "rating.*")
    return rated.withColumn("keep", F.col("top_probability") >= 0.5)
