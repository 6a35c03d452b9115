"""The model frame, type-based imputation and the seeded fold split.

The gift-size model predicts log10 of a household's two-year new giving and
commitments (ngc) after T from what was known at T. Only households that
gave in the label years are modelled, and the split keeps every member of a
household in the same fold, so no household is seen in training and test.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from givesnap.config import FOLD_LABELS, FOLD_SEED, MEASURES, TEST_FOLD, RunParams
from givesnap.operators.ranking import global_row_number
from givesnap.plans import giving as G

MISSING = "Missing"
TARGETS = ("ngc_target_fy1", "ngc_target_fy2")
# Yearly measures used as model features, lags 0..4.
LAG_FEATURES = tuple(f"{m}_tfy{k}" for m in MEASURES for k in range(5))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def impute_by_type(df: DataFrame) -> DataFrame:
    """Numeric NULL becomes 0 and text NULL becomes 'Missing'; other types stay."""
    fills: dict[str, Column] = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, T.NumericType):
            fills[f.name] = F.coalesce(F.col(f.name), F.lit(0).cast(f.dataType))
        elif isinstance(f.dataType, T.StringType):
            fills[f.name] = F.coalesce(F.col(f.name), F.lit(MISSING))
    return df.withColumns(fills) if fills else df


def log_label(t1: str = TARGETS[0], t2: str = TARGETS[1]) -> Column:
    """log10 of two-year giving plus one."""
    return F.log10(F.col(t1) + F.col(t2) + F.lit(1.0))


def positive_cohort(df: DataFrame) -> DataFrame:
    """Rows that gave in the label years (after imputation)."""
    return df.filter((F.col(TARGETS[0]) + F.col(TARGETS[1])) > 0)


def model_inputs(eligible: DataFrame, ledger: DataFrame, p: RunParams) -> DataFrame:
    """Eligible persons with their household's giving totals, lags, targets and
    loyalty segment, imputed by type but not yet filtered on the targets."""
    g = G.household_giving(ledger, p).select(
        "household_id",
        *[F.col(f"{m}_total").cast("double") for m in ("cash", "ngc", "cru")],
        G.loyalty_segment_expr().alias("cru_giving_segment"),
        *[F.col(f"ngc{s}").cast("double").alias(f"ngc{s}") for s, _ in G.target_periods(p)],
        *[F.col(c).cast("double") for c in LAG_FEATURES],
    )
    rows = eligible.select("id_number", "household_id").join(g, "household_id", "left")
    return impute_by_type(rows)


def model_frame(eligible: DataFrame, ledger: DataFrame, p: RunParams) -> DataFrame:
    """The model frame: persons that gave in the label years, with the log label."""
    rows = positive_cohort(model_inputs(eligible, ledger, p))
    return rows.select(
        "id_number", "household_id", "cash_total", "ngc_total", "cru_total", "cru_giving_segment",
        *TARGETS, log_label().alias("label"),
    )


def assign_folds(keys: DataFrame, key: str = "household_id", seed: int = FOLD_SEED) -> DataFrame:
    """Deal fold labels 1..10, -1 over the distinct keys in a seeded random order.

    The order is xxhash64 of (seed, key), ties broken by the key, so it is
    the same on any cluster. Numbering runs in parallel over range
    partitions; dealing label i to row number r with r = i (mod 11) makes
    fold sizes differ by at most one, the earlier labels taking the extras.
    """
    distinct = keys.select(key).filter(F.col(key).isNotNull()).distinct()
    numbered = global_row_number(distinct, [F.xxhash64(F.lit(seed), F.col(key)), F.col(key)], "_i")
    labels = F.array(*[F.lit(x) for x in FOLD_LABELS])
    return numbered.select(
        key, F.element_at(labels, ((F.col("_i") - 1) % len(FOLD_LABELS) + 1).cast("int")).alias("fold")
    )


def fold_sizes(folds: DataFrame) -> DataFrame:
    return folds.groupBy("fold").agg(F.count(F.lit(1)).alias("households"))


def with_folds(df: DataFrame, folds: DataFrame, key: str = "household_id") -> DataFrame:
    return df.join(folds, key, "inner")


def split(df: DataFrame, test_fold: int = TEST_FOLD) -> tuple[DataFrame, DataFrame]:
    """(training rows, test rows) of a frame carrying a fold column."""
    return df.filter(F.col("fold") != F.lit(test_fold)), df.filter(F.col("fold") == F.lit(test_fold))


def segment_levels(train: DataFrame, column: str = "cru_giving_segment") -> list[str]:
    """Sorted levels of a text column on the training rows (a short code list)."""
    return sorted(r[0] for r in train.select(column).distinct().collect())


def indicator_columns(column: str, levels: Sequence[str]) -> dict[str, Column]:
    """One 0/1 column per level except the first, named as column + level."""
    return {f"{column}{lv}": (F.col(column) == F.lit(lv)).cast("double") for lv in levels[1:]}
