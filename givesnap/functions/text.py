"""Text column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Multipliers of the unit letter that may follow the amount in a dollar label.
DOLLAR_UNITS = {"K": 1_000, "M": 1_000_000, "B": 1_000_000_000}


def trim_to_null(c: str | Column) -> Column:
    """Strip spaces; an empty result becomes NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.trim(c), F.lit(""))


def flag(cond: Column, yes: str = "Y", no: str | None = "N") -> Column:
    """A text flag from a condition: yes when it holds, else no (NULL counts as not)."""
    out = F.when(cond, F.lit(yes))
    return out.otherwise(F.lit(no)) if no is not None else out


def sorted_list(values: Column, sep: str = "; ") -> Column:
    """Join a set of text values sorted ascending; an empty set gives NULL."""
    return F.when(F.size(values) > 0, F.array_join(F.array_sort(values), sep))


def dollar_lower_bound(rating_code: str | Column, rating_desc: str | Column) -> Column:
    """Lower end in dollars of a dollar-range label such as '$1M - $1.9M'.

    Rating code '0' is 0. Otherwise the first number in the label (digits with
    an optional decimal part), times the unit letter right after it (K, M, B,
    in any case). NULL when the label is NULL or holds no number.
    """
    code = F.col(rating_code) if isinstance(rating_code, str) else rating_code
    desc = F.col(rating_desc) if isinstance(rating_desc, str) else rating_desc
    pattern = r"([0-9]+(\.[0-9]+)?)([A-Za-z]?)"
    number = F.regexp_extract(desc, pattern, 1)
    unit = F.upper(F.regexp_extract(desc, pattern, 3))
    scale = F.lit(1)
    for letter, mult in DOLLAR_UNITS.items():
        scale = F.when(unit == F.lit(letter), F.lit(mult)).otherwise(scale)
    amount = number.try_cast("decimal(18,2)") * scale.cast("decimal(18,0)")
    value = F.when(number != F.lit(""), amount)
    return (
        F.when(code == F.lit("0"), F.lit(0))
        .otherwise(value)
        .cast("decimal(18,2)")
    )
