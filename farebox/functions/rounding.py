"""Exact rounding of means and ratios, halves away from zero.

``avg`` over integers followed by ``round`` can round twice (Spark's decimal
average carries four places first, so 20099/20000 would give 1.01). Instead
the rounded value is computed from the exact sum ``s`` and count ``n`` in
integer arithmetic: units of 10^-places are
``sign(s) * ((2 * 10^places * |s| + n) div (2 * n))``, NULL when ``n`` is 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _div(a: Column, b: Column) -> Column:
    """SQL integral division (``a div b``) of two bigint columns."""
    return F.call_function("div", a, b)


def rounded_ratio(numerator: Column, denominator: Column, places: int = 2,
                  precision: int = 20) -> Column:
    """numerator / denominator as decimal(precision, places), rounded exactly.

    Both are integer columns; the result is NULL unless the denominator is
    positive.
    """
    s = numerator.cast("bigint")
    n = denominator.cast("bigint")
    scale = 10 ** places
    units = F.signum(s).cast("bigint") * _div(F.lit(2 * scale) * F.abs(s) + n, F.lit(2) * n)
    value = (units.cast("decimal(38,0)") / F.lit(scale)).cast(f"decimal({precision},{places})")
    return F.when(n > 0, value)


def rounded_mean(total: Column, count: Column, places: int = 2) -> Column:
    """Mean of integers from their exact sum and count, as decimal(20, places)."""
    return rounded_ratio(total, count, places=places, precision=20)
