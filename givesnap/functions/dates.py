"""Fiscal-year and partial-date column expressions.

A fiscal year is named for the calendar year it ends in and starts in
fy_start_month (September). Partial dates are 'yyyymmdd' text with '00' for
an unknown month or day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fiscal_year(d: str | Column, start_month: int = 9) -> Column:
    """Fiscal year of a date or timestamp: its year, plus one from start_month."""
    d = _col(d)
    return (F.year(d) + (F.month(d) >= start_month).cast("int")).cast("int")


def calendar_date(ts: str | Column) -> Column:
    """The calendar date of a timestamp, without its time of day."""
    return F.to_date(_col(ts))


def partial_date(s: str | Column) -> Column:
    """The date a partial 'yyyymmdd' text names, when its year and month are known.

    Needs eight digits, a year other than 0000 and a month 01-12. An unknown
    day (00) reads as the first of the month. An impossible day gives NULL.
    """
    s = _col(s)
    y, m, d = F.substring(s, 1, 4), F.substring(s, 5, 2), F.substring(s, 7, 2)
    ok = s.rlike("^[0-9]{8}$") & (y != F.lit("0000")) & (m >= F.lit("01")) & (m <= F.lit("12"))
    day = F.when(d == F.lit("00"), F.lit("01")).otherwise(d)
    return F.when(ok, F.try_to_date(F.concat(y, m, day), "yyyyMMdd"))


def partial_fy_strict(s: str | Column, fallback: str | Column, start_month: int = 9) -> Column:
    """Fiscal year of a partial date with known year and month, else of the fallback."""
    return F.coalesce(fiscal_year(partial_date(s), start_month), fiscal_year(fallback, start_month))


def partial_fy_lenient(s: str | Column, fallback: str | Column, start_month: int = 9) -> Column:
    """As partial_fy_strict, but a known year with month 00 is taken as the fiscal year."""
    s = _col(s)
    y, m = F.substring(s, 1, 4), F.substring(s, 5, 2)
    year_only = F.when(
        s.rlike("^[0-9]{8}$") & (y != F.lit("0000")) & (m == F.lit("00")), y.cast("int")
    )
    return F.coalesce(
        fiscal_year(partial_date(s), start_month), year_only, fiscal_year(fallback, start_month)
    )
