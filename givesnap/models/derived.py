"""Optional columns for the gift-size models: merged levels, thresholds, presence and cohorts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from givesnap.config import RunParams
from givesnap.models.frame import MISSING
from givesnap.plans import giving as G
from givesnap.plans.channels import household_spine

# Programme groups that count as another one.
PROGRAM_LEVELS = {"UNK": "FT"}
LARGE_GIFT = 10_000


def collapse_levels(text: Column, merged: Mapping[str, str]) -> Column:
    """text without outer spaces; levels in `merged` become the level they name, and gaps 'Missing'."""
    level = F.coalesce(F.nullif(F.trim(text), F.lit("")), F.lit(MISSING))
    out = level
    for old, new in merged.items():
        out = F.when(level == old, new).otherwise(out)
    return out


def threshold_flag(value: Column, least: float | None = None) -> Column:
    """1 where value is `least` or more (without it: above 0), else 0; a gap is 0."""
    reached = value > 0 if least is None else value >= least
    return F.coalesce(reached, F.lit(False)).cast("int")


def delimiter_count(text: Column, delimiter: str) -> Column:
    """How often the delimiter stands in text, but never below 1."""
    return F.greatest(F.coalesce(F.length(text) - F.length(F.replace(text, F.lit(delimiter))), F.lit(0)), F.lit(1))


def derived_features(eligible: DataFrame, constituents: DataFrame, ledger: DataFrame, strategy: DataFrame, p: RunParams) -> DataFrame:
    """The optional columns of every eligible person; none is ever NULL."""
    spine = household_spine(constituents).select("id_number", "program_group", "degrees_concat", "record_status_code", "first_year_num")
    giving = G.household_giving(ledger, p).select("household_id", "cru_tfy1", "cru_total")
    rows = (
        eligible.select("id_number", "household_id")
        .join(spine, "id_number")
        .join(giving, "household_id", "left")
        .join(strategy.select("household_id", "has_strategy_flag"), "household_id", "left")
    )
    yes = lambda c: F.coalesce(c, F.lit(False))
    return rows.select(
        "id_number",
        collapse_levels(F.col("program_group"), PROGRAM_LEVELS).alias("program_group"),
        threshold_flag(F.col("cru_tfy1")).alias("cru_tfy1_flag"),
        threshold_flag(F.col("cru_tfy1"), LARGE_GIFT).alias("cru_tfy1_10k_flag"),
        F.coalesce("has_strategy_flag", F.lit("N")).alias("strategy_flag"),
        delimiter_count(F.col("degrees_concat"), ";").alias("degree_separators"),
        yes((F.col("id_number") == F.col("household_id")) & (F.col("record_status_code") == "A")).alias("active_primary"),
        yes(F.col("first_year_num") > 0).alias("degree_holder"),
        yes(F.col("cru_total") > 0).alias("past_donor"),
    )
