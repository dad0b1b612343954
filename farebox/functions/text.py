"""Text clean-up expressions.

Only the ASCII space is trimmed: tabs, no-break spaces and case survive, as the
silver layer promises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(col: Column) -> Column:
    """Remove ASCII spaces (U+0020) at both ends; NULL stays NULL."""
    return F.trim(col, F.lit(" "))


def blank_to_null(col: Column) -> Column:
    """Exactly '' becomes NULL; everything else is kept."""
    return F.nullif(col, F.lit(""))


def trimmed_or_null(col: Column) -> Column:
    """Trim ASCII spaces, then turn '' into NULL."""
    return blank_to_null(trim_spaces(col))


def leading_number(col: Column) -> Column:
    """Leading ASCII digits after trimming spaces, leading zeros kept.

    '102 MAIN ST' gives '102', '52A' gives '52', '007' stays '007', and text
    that does not start with a digit ('SHUTTLE') gives NULL.
    """
    return blank_to_null(F.regexp_extract(trim_spaces(col), r"^[0-9]+", 0))
