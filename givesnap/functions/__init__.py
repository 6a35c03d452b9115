"""Column helpers: fiscal years, partial dates, text and dollar labels."""

from givesnap.functions.dates import (
    calendar_date,
    fiscal_year,
    partial_date,
    partial_fy_lenient,
    partial_fy_strict,
)
from givesnap.functions.text import dollar_lower_bound, flag, sorted_list, trim_to_null

__all__ = [
    "calendar_date",
    "dollar_lower_bound",
    "fiscal_year",
    "flag",
    "partial_date",
    "partial_fy_lenient",
    "partial_fy_strict",
    "sorted_list",
    "trim_to_null",
]
