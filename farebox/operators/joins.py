"""Join helpers."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Per-file and per-year side tables hold one row per landed file or year.
# Above this many rows they are joined by shuffle (with adaptive skew
# splitting) instead of being broadcast.
SMALL_SIDE_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = SMALL_SIDE_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows.

    Beyond the bound it is returned unhinted and the planner shuffles it like
    any other side. Nothing is cached: a cached side table would outlive a file
    that is replaced at the same path, and hide its new rows.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def collect_small(df: DataFrame, max_rows: int = SMALL_SIDE_ROWS) -> DataFrame | None:
    """``df`` as a driver-local table if it has at most ``max_rows`` rows, else None.

    For side tables with one row per file or per year: the rows are fetched
    once, and later joins broadcast them without recomputing ``df``.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return local_table(df.sparkSession, [tuple(r) for r in rows], df.schema)


def local_table(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A table of rows carried in the plan as one JSON literal.

    Parsed by ``from_json`` in the JVM, so no Python worker is involved and
    building it costs one call however many rows it has. Meant for a bounded
    number of rows (one per file or per year).
    """
    names = [f.name for f in schema.fields]
    text = json.dumps([dict(zip(names, row)) for row in rows], default=str)
    return spark.range(1).select(
        F.inline(F.from_json(F.lit(text), T.ArrayType(schema))).alias(*names)).select(*names)
