"""Model fits of the log label: forest, least squares, Gaussian GLM, additive
spline model and a kernel regression, all trained on the non-test folds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from givesnap.config import FOLD_SEED
from givesnap.session import checkpointed
from givesnap.models.forest import BINS, LEAF_ROWS, grow_forest
from givesnap.models.frame import LAG_FEATURES, indicator_columns, segment_levels
from givesnap.models.least_squares import (
    INTERCEPT,
    LinearFit,
    fit_least_squares,
    freedom,
    moments,
    natural_spline_basis,
    penalty_for,
    roughness,
    solve,
)

# Forest settings: 500 trees, square root of the feature count per split and
# at least 5 rows per leaf. Only the groups of bagged trees have a depth limit, MLlib's own.
FOREST_TREES = 500
FOREST_MIN_NODE = LEAF_ROWS
FOREST_MAX_DEPTH = 30
FOREST_BINS = BINS
# Node statistics that each running task gathers per pass; larger values grow more nodes per pass.
FOREST_NODE_MEMORY_MB = 512
FOREST_NUMERIC = ("cash_total", "ngc_total", "cru_total", *LAG_FEATURES)
FOREST_CATEGORICAL = ("cru_giving_segment",)
# Linear design: totals, then the yearly cash and cru lags 0..4.
LINEAR_NUMERIC = (
    "cash_total", "ngc_total", "cru_total",
    *[f"cash_tfy{k}" for k in range(5)], *[f"cru_tfy{k}" for k in range(5)],
)
SEGMENT = "cru_giving_segment"
# Smooth curves: intervals between their knots, and the degrees of freedom they keep.
SPLINE_INTERVALS = 12
SPLINE_FREEDOM = 4.0
# Kernel regression settings: cost 1, errors below 0.1 free, rounds of the solver, random features.
KERNEL_COST = 1.0
KERNEL_EPSILON = 0.1
KERNEL_ROUNDS = 20
KERNEL_FEATURES = 300


def forest_pipeline(numeric: Sequence[str], categorical: Sequence[str], trees: int = FOREST_TREES,
                    seed: int = FOLD_SEED) -> Pipeline:
    """Index text columns (kept as categorical), assemble, fit a regression forest."""
    indexed = [f"{c}__idx" for c in categorical]
    stages = [
        StringIndexer(inputCol=c, outputCol=o, handleInvalid="keep", stringOrderType="alphabetAsc")
        for c, o in zip(categorical, indexed)
    ]
    stages.append(VectorAssembler(inputCols=[*numeric, *indexed], outputCol="features", handleInvalid="keep"))
    stages.append(
        RandomForestRegressor(
            featuresCol="features",
            labelCol="label",
            predictionCol="prediction",
            numTrees=trees,
            featureSubsetStrategy="sqrt",
            minInstancesPerNode=FOREST_MIN_NODE,
            maxDepth=FOREST_MAX_DEPTH,
            maxBins=FOREST_BINS,
            maxMemoryInMB=FOREST_NODE_MEMORY_MB,
            cacheNodeIds=True,
            seed=seed,
        )
    )
    return Pipeline(stages=stages)


def forest_feature_names(numeric: Sequence[str], categorical: Sequence[str]) -> list[str]:
    return [*numeric, *categorical]


@dataclass(frozen=True)
class LinearDesign:
    """The linear model's term columns: numeric terms plus segment indicators."""

    numeric: tuple[str, ...]
    levels: tuple[str, ...]

    def columns(self) -> dict[str, Column]:
        return {
            **{c: F.col(c).cast("double") for c in self.numeric},
            **indicator_columns(SEGMENT, list(self.levels)),
        }

    def terms(self) -> list[str]:
        return list(self.columns())

    def apply(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.columns())


def linear_design(train: DataFrame, numeric: Sequence[str] = LINEAR_NUMERIC) -> LinearDesign:
    return LinearDesign(tuple(numeric), tuple(segment_levels(train, SEGMENT)))


def fit_linear(train: DataFrame, design: LinearDesign) -> LinearFit:
    return fit_least_squares(design.apply(train), design.terms())


def fit_gaussian_glm(train: DataFrame, design: LinearDesign, kept: Sequence[str]) -> dict[str, float | None]:
    """Gaussian identity-link GLM on the kept terms; dropped terms get None."""
    data = design.apply(train)
    assembled = VectorAssembler(inputCols=list(kept), outputCol="features").transform(data)
    model = GeneralizedLinearRegression(
        family="gaussian", link="identity", labelCol="label", featuresCol="features", maxIter=50, tol=1e-10
    ).fit(assembled)
    coef: dict[str, float | None] = {INTERCEPT: float(model.intercept)}
    for t in design.terms():
        coef[t] = None
    for t, v in zip(kept, model.coefficients.toArray()):
        coef[t] = float(v)
    return coef


def spline_knots(train: DataFrame, column: str, intervals: int = SPLINE_INTERVALS) -> list[float]:
    """Knots at evenly spaced quantiles of the training rows.

    The quantile sketch is distributed; only the knot values come back.
    """
    return train.approxQuantile(column, [i / intervals for i in range(intervals + 1)], 0.001)


@dataclass(frozen=True)
class SplineFit:
    """An additive fit: linear terms, and smooth curves with the degrees of freedom each of them keeps."""

    columns: dict[str, Column]
    fit: LinearFit
    freedom: dict[str, float]


def fit_splines(train: DataFrame, linear: dict[str, Column], smooth: Sequence[str], df: float = SPLINE_FREEDOM) -> SplineFit:
    """Least squares with a penalised natural cubic spline in each smooth column.

    Each curve has many knots, and its bends are penalised just so much that it
    keeps df degrees of freedom. The penalties follow from the same moments as
    the fit, so the rows are read no more often than for a linear one.
    """
    columns, rough = dict(linear), {}
    for name in smooth:
        knots = spline_knots(train, name)
        basis = natural_spline_basis(F.col(name), knots, name)
        rough[name] = (slice(len(columns), len(columns) + len(basis)), roughness(knots) if len(basis) > 1 else np.zeros((1, 1)))
        columns |= basis
    terms = list(columns)
    found = moments(train.select(*[c.alias(t) for t, c in columns.items()], "label"), terms)
    penalty, kept = np.zeros((len(terms), len(terms))), {}
    scale = np.where(found.sd > 0, found.sd, np.inf)[:-1]
    for name, (at, cost) in rough.items():
        gram = found.corr[at, at]
        penalty[at, at] = penalty_for(gram, cost / np.outer(scale[at], scale[at]), df)
        kept[name] = freedom(gram, penalty[at, at])
    return SplineFit(columns, solve(found, terms, penalty), kept)


@dataclass(frozen=True)
class KernelFeatures:
    """Random Fourier features approximating a radial kernel exp(-g |x - y|^2)."""

    inputs: tuple[str, ...]
    mean: tuple[float, ...]
    sd: tuple[float, ...]
    weights: np.ndarray
    offsets: np.ndarray

    @property
    def gamma(self) -> float:
        return 1.0 / max(len(self.inputs), 1)

    def features(self) -> Column:
        """The random features as an ML vector, computed batch by batch.

        The projection is one matrix product per Arrow batch in a pandas UDF;
        as a column expression it would be hundreds of nested sums that the
        code generator cannot compile into one method.
        """
        zs = F.array(*[
            ((F.col(c).cast("double") - F.lit(m)) / F.lit(s))
            for c, m, s in zip(self.inputs, self.mean, self.sd)
        ])
        weights, offsets = self.weights, self.offsets
        scale = float(np.sqrt(2.0 / len(offsets)))

        @pandas_udf(T.ArrayType(T.DoubleType()))
        def project(z: pd.Series) -> pd.Series:
            x = np.stack(z.to_numpy()) if len(z) else np.zeros((0, weights.shape[1]))
            feats = scale * np.cos(x @ weights.T + offsets)
            return pd.Series(list(feats))

        return array_to_vector(project(zs))


def kernel_features(train: DataFrame, inputs: Sequence[str], n_features: int = KERNEL_FEATURES,
                    seed: int = FOLD_SEED) -> KernelFeatures:
    """Standardise inputs on the training rows and draw the random projection.

    Constant inputs are left out. The kernel width is 1 / (number of inputs).
    """
    stats = train.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(inputs)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(inputs)],
    ).first()
    keep = [i for i, _ in enumerate(inputs) if (stats[f"s{i}"] or 0.0) > 0]
    p = max(len(keep), 1)
    gamma = 1.0 / p
    rng = np.random.default_rng(seed)
    weights = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(n_features, len(keep)))
    offsets = rng.uniform(0.0, 2.0 * np.pi, size=n_features)
    return KernelFeatures(
        tuple(inputs[i] for i in keep),
        tuple(float(stats[f"m{i}"]) for i in keep),
        tuple(float(stats[f"s{i}"]) for i in keep),
        weights,
        offsets,
    )


def fit_kernel_regression(train: DataFrame, kf: KernelFeatures, cost: float = KERNEL_COST, epsilon: float = KERNEL_EPSILON,
                          rounds: int = KERNEL_ROUNDS):
    """Support-vector regression of the standardised label on the random features.

    Minimises half the squared weights plus cost times the sum of what each
    error exceeds epsilon by, so single wild labels pull no harder than others.
    Every round replaces the loss by parabolas that touch it at the present
    errors and lie above it elsewhere. Their minimum is one distributed weighted
    least-squares fit, and it never makes the loss larger. Returns (model, label
    mean, label sd).
    """
    stats = train.agg(F.avg("label").alias("m"), F.stddev_pop("label").alias("s")).first()
    m, s = float(stats["m"]), float(stats["s"] or 1.0) or 1.0
    data = checkpointed(train.select(kf.features().alias("features"), ((F.col("label") - F.lit(m)) / F.lit(s)).alias("z")))
    scored, model = data.withColumn("prediction", F.lit(0.0)), None
    for _ in range(rounds):
        error = F.col("z") - F.col("prediction")
        above, below = (F.greatest(F.abs(side - epsilon), F.lit(1e-3)) for side in (error, -error))
        touching = scored.select(
            "features",
            (F.col("z") - epsilon * (below - above) / (below + above)).alias("goal"),
            (0.5 / above + 0.5 / below).alias("weight"),
        )
        total = touching.agg(F.sum("weight")).first()[0]
        model = LinearRegression(
            featuresCol="features", labelCol="goal", weightCol="weight", regParam=1.0 / (cost * total), elasticNetParam=0.0,
            standardization=False, solver="normal",
        ).fit(touching)
        scored = model.transform(data)
    return model, m, s


def kernel_predict(model, kf: KernelFeatures, m: float, s: float, df: DataFrame) -> DataFrame:
    scored = model.transform(df.withColumn("features", kf.features()))
    return scored.withColumn("prediction", F.col("prediction") * F.lit(s) + F.lit(m)).drop("features")


def fit_forest(train: DataFrame, numeric: Sequence[str] = FOREST_NUMERIC,
               categorical: Sequence[str] = FOREST_CATEGORICAL, trees: int = FOREST_TREES) -> PipelineModel:
    prepare = Pipeline(stages=forest_pipeline(numeric, categorical).getStages()[:-1]).fit(train)
    return PipelineModel([*prepare.stages, grow_forest(prepare.transform(train).select("features", "label"), trees, FOLD_SEED)])
