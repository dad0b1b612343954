"""Column expressions shared by the cleaning and aggregation jobs."""

from farebox.functions.casts import (
    date_cast_ok,
    date_or_null,
    int_cast_ok,
    int_or_null,
    strict_date,
    strict_int,
)
from farebox.functions.rounding import rounded_mean, rounded_ratio
from farebox.functions.text import blank_to_null, leading_number, trim_spaces, trimmed_or_null

__all__ = [
    "blank_to_null",
    "date_cast_ok",
    "date_or_null",
    "int_cast_ok",
    "int_or_null",
    "leading_number",
    "rounded_mean",
    "rounded_ratio",
    "strict_date",
    "strict_int",
    "trim_spaces",
    "trimmed_or_null",
]
