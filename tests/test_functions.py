"""Scalar rules: trimming, leading route numbers, strict casts and exact rounding."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from farebox.functions import (
    leading_number,
    rounded_mean,
    rounded_ratio,
    strict_date,
    strict_int,
    trimmed_or_null,
)


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_trim_keeps_tabs_and_no_break_spaces(spark):
    df = one_column(spark, [" a ", "\ta\t", " a", "", " ", None])
    got = [r[0] for r in df.select(trimmed_or_null(F.col("v"))).collect()]
    assert got == ["a", "\ta\t", " a", None, None, None]


def test_leading_number(spark):
    df = one_column(spark, ["102 MAIN ST", "52A", "SHUTTLE", "007", " 12 ", "", None, "+5"])
    got = [r[0] for r in df.select(leading_number(F.col("v"))).collect()]
    assert got == ["102", "52", None, "007", "12", None, None, None]


def test_strict_int_accepts(spark):
    df = one_column(spark, [" 10 ", "+5", "-3", None, "2147483647"])
    got = [r[0] for r in df.select(strict_int(F.col("v"), "t.c")).collect()]
    assert got == [10, 5, -3, None, 2147483647]


@pytest.mark.parametrize("bad", ["10.0", "", " ", "abc", "2147483648", "1_000", "0x1F", "\t5"])
def test_strict_int_rejects(spark, bad):
    df = one_column(spark, ["1", bad])
    with pytest.raises(PySparkException):
        df.select(strict_int(F.col("v"), "t.c")).collect()


def test_strict_date_accepts(spark):
    df = one_column(spark, ["2024-01-02", "2024-01-02 00:00:00", "2024-01-02T00:00:00", None])
    got = [str(r[0]) if r[0] else None for r in df.select(strict_date(F.col("v"), "t.d")).collect()]
    assert got == ["2024-01-02", "2024-01-02", "2024-01-02", None]


@pytest.mark.parametrize("bad", ["2024", "2024-01", "2024-01-02 junk", "1/2/2024", "2024-02-30",
                                 "20240102", " 2024-01-02"])
def test_strict_date_rejects(spark, bad):
    df = one_column(spark, [bad])
    with pytest.raises(PySparkException):
        df.select(strict_date(F.col("v"), "t.d")).collect()


@pytest.mark.parametrize("s,n,want", [(201, 200, "1.01"), (-201, 200, "-1.01"), (1, 8, "0.13"),
                                      (20099, 20000, "1.00"), (0, 3, "0.00"), (5, 0, None)])
def test_rounded_mean_cases(spark, s, n, want):
    df = spark.createDataFrame([(s, n)], "s long, n long")
    got = df.select(rounded_mean(F.col("s"), F.col("n"))).collect()[0][0]
    assert got == (Decimal(want) if want is not None else None)


def exact(s: int, n: int, places: int) -> Decimal:
    """s / n rounded to ``places`` with halves away from zero, from exact rationals."""
    q = Fraction(s, n)
    scale = 10 ** places
    units = (abs(q) * scale * 2 + 1) // 2  # floor(|q| * scale + 1/2)
    value = Decimal(int(units)) / Decimal(scale)
    return -value if q < 0 else value


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)),
                min_size=1, max_size=20), st.sampled_from([2, 4]))
def test_rounded_ratio_matches_exact_rational_rounding(spark, pairs, places):
    df = spark.createDataFrame(pairs, "s long, n long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("s"), F.col("n"), places=places,
                                                 precision=20 + places)).collect()]
    want = [exact(s, n, places) for s, n in pairs]
    assert [Decimal(g) for g in got] == want
