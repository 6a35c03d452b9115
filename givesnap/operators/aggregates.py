"""Conditional aggregates, period pivots, coverage counts and top-1 per group."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sum_if(cond: Column, x: Column, default: Column | None = None) -> Column:
    """Sum of x over rows where cond holds; NULL (or default) when none match."""
    s = F.sum(F.when(cond, x))
    return F.coalesce(s, default) if default is not None else s


def count_if(cond: Column, x: Column | None = None) -> Column:
    """Number of rows where cond holds (and x, if given, is not NULL)."""
    return F.count(F.when(cond, x if x is not None else F.lit(1)))


def count_distinct_if(cond: Column, x: Column) -> Column:
    """Exact number of distinct non-NULL x among rows where cond holds.

    Spark plans distinct aggregates with a first shuffle on (group, value),
    so a hot group is spread over tasks before the final count.
    """
    return F.count_distinct(F.when(cond, x))


def period_pivot(
    period: Column,
    periods: Iterable[tuple[str, object]],
    measures: dict[str, tuple[Column, Column]],
) -> list[Column]:
    """One conditional-sum column per measure and period, for a single agg().

    periods: (suffix, period value); measures: name -> (condition, value).
    A cell is NULL when no row of that period qualifies.
    """
    out = []
    for name, (cond, value) in measures.items():
        for suffix, p in periods:
            out.append(F.sum(F.when(cond & (period == F.lit(p)), value)).alias(f"{name}{suffix}"))
    return out


def coverage_counts(start: Column, stop: Column, years: Sequence[tuple[str, int]], cond: Column | None = None) -> list[Column]:
    """Per year, the number of rows whose [start, stop] interval covers it."""
    c = cond if cond is not None else F.lit(True)
    return [
        F.count(F.when(c & (F.lit(y) >= start) & (F.lit(y) <= stop), F.lit(1))).alias(name)
        for name, y in years
    ]


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each group under a total order.

    Filtering row_number() == 1 lets Spark apply a partial group limit in
    every map task before the shuffle, so a hot group ships one row per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column], values: Sequence[str]) -> DataFrame:
    """Per group, the minimum of each value among the rows tied for first place."""
    w = Window.partitionBy(*keys).orderBy(*order)
    first = df.withColumn("_dr", F.dense_rank().over(w)).filter(F.col("_dr") == 1)
    return first.groupBy(*keys).agg(*[F.min(v).alias(v) for v in values])


def ordered_join(value: Column, order: Sequence[Column], sep: str = "; ") -> Column:
    """Aggregate: non-NULL values joined by sep in the given order (repeats kept).

    order holds sortable columns, ascending; negate a number for descending.
    An all-NULL group gives NULL.
    """
    entry = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)], value.alias("_v"))
    items = F.array_sort(F.collect_list(F.when(value.isNotNull(), entry)))
    joined = F.array_join(F.transform(items, lambda e: e["_v"]), sep)
    return F.when(F.size(items) > 0, joined)


def exact_quantiles(value: str, weight: str, probs: Sequence[float]) -> Column:
    """Exact percentiles with linear interpolation over a (value, frequency) table.

    Aggregating a frequency table keeps the buffer at the number of distinct
    values, not the number of rows.
    """
    return F.expr(f"percentile({value}, array({', '.join(str(p) for p in probs)}), {weight})")
