"""Strict casts for the silver layer.

A value that does not cast fails the whole job (through ``raise_error``), so a
silver table is either fully typed or not written at all. The accepted shapes
are narrower than Spark's own string casts: Spark's date cast would accept
'2024' or '2024-01-02 junk', which silver rejects.

* integer: optional ASCII spaces around an optional sign and ASCII digits,
  within the 32-bit range (' 10 ', '+5', '-3' pass; '10.0', '', ' ', '1_000'
  and '2147483648' fail);
* date: ``yyyy-MM-dd``, optionally followed by a space or 'T' and a clock
  time; the date part is kept and must be a real calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` ends the text itself; ``$`` would let a final line break pass.
INT_SHAPE = r"^ *[+-]?[0-9]+ *\z"
DATE_SHAPE = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
              r"([ T]([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?\z")


def int_or_null(col: Column) -> Column:
    """Text cast to int, NULL where it has another shape."""
    return F.when(col.rlike(INT_SHAPE), F.trim(col, F.lit(" ")).try_cast("int"))


def date_or_null(col: Column) -> Column:
    """ISO date text cast to a date, NULL where it has another shape."""
    return F.when(col.rlike(DATE_SHAPE), F.substring(col, 1, 10).try_cast("date"))


def int_cast_ok(col: Column) -> Column:
    """True when ``col`` is NULL or casts under the strict integer rule."""
    return col.isNull() | int_or_null(col).isNotNull()


def date_cast_ok(col: Column) -> Column:
    """True when ``col`` is NULL or casts under the strict date rule."""
    return col.isNull() | date_or_null(col).isNotNull()


def strict_int(col: Column, what: str) -> Column:
    """Cast text to int; any other text than the accepted shape fails the job."""
    value = int_or_null(col)
    return F.when(col.isNull(), F.lit(None).cast("int")).when(
        value.isNotNull(), value
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"invalid integer for {what}: '"), col, F.lit("'"))).cast("int")
    )


def strict_date(col: Column, what: str) -> Column:
    """Cast ISO date text (with an optional time part) to a date, or fail the job."""
    value = date_or_null(col)
    return F.when(col.isNull(), F.lit(None).cast("date")).when(
        value.isNotNull(), value
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"invalid date for {what}: '"), col, F.lit("'"))).cast("date")
    )
