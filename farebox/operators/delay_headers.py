"""Binding drifting delay-file headers to the ten canonical delay columns.

A landed delay file arrives as lines ``(file_id, line_no, cells)``; the line
with the lowest ``line_no`` is its header. Headers drift between years
('Date' or 'Report Date', 'Route' or 'Line', ...), columns get reordered,
dropped or repeated, so every file is bound by its own header.

The header of each file is found with one partial aggregation (``min_by``),
so only one row per file and map task crosses the shuffle. All per-header work
uses array functions on that single row, and the per-file positions are
joined back to the lines by broadcast after a size check: a shuffle on
``file_id`` would put every line of a file, possibly a third of the data, in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.joins import bounded_broadcast, collect_small

# The ten canonical delay columns, in bronze column order.
DELAY_COLUMNS = [
    "report_date", "route", "time", "day", "location",
    "incident", "min_delay", "min_gap", "direction", "vehicle",
]

# Normalized header text -> canonical column. These aliases cover the header
# drift across the yearly files.
HEADER_ALIASES = {
    "date": "report_date", "report date": "report_date",
    "route": "route", "line": "route",
    "time": "time",
    "day": "day",
    "location": "location", "station": "location",
    "incident": "incident", "code": "incident",
    "delay": "min_delay", "min delay": "min_delay",
    "gap": "min_gap", "min gap": "min_gap",
    "direction": "direction", "bound": "direction",
    "vehicle": "vehicle",
}


def normalize_header(cell: Column) -> Column:
    """Drop a leading byte-order mark, strip white space, lower-case; NULL gives ''."""
    no_bom = F.regexp_replace(F.coalesce(cell, F.lit("")), "^\ufeff", "")
    return F.lower(F.regexp_replace(no_bom, r"(?U)^\s+|\s+$", ""))


def _alias_map() -> Column:
    pairs = []
    for header, column in HEADER_ALIASES.items():
        pairs += [F.lit(header), F.lit(column)]
    return F.create_map(*pairs)


def canonical_of(cell: Column) -> Column:
    """Canonical column a raw header cell names, or NULL."""
    return F.try_element_at(_alias_map(), normalize_header(cell))


# Above this many files, header lines are fetched by a broadcast join alone,
# without an IN-list filter pushed to the scan.
PUSHED_HEADER_KEYS = 10_000


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_id, header_line, header`` (cells of the lowest line)."""
    return file_headers_bounded(lines)[0]


def file_headers_bounded(lines: DataFrame) -> tuple[DataFrame, bool]:
    """The headers, and whether they were collected (so their size is known to be small).

    The lowest line of each file is found by a hash aggregate over
    ``(file_id, line_no)`` alone; only those lines are then fetched, through an
    IN-list filter that the Parquet scan can use to skip row groups, and an
    exact broadcast join. (Aggregating ``cells`` directly would sort every
    line.) With up to ``PUSHED_HEADER_KEYS`` files the result is a small
    driver-local table; beyond that it stays distributed.
    """
    firsts = lines.groupBy("file_id").agg(F.min("line_no").alias("header_line"))
    keys = collect_small(firsts, PUSHED_HEADER_KEYS)
    if keys is None:
        header_lines = lines.join(firsts.withColumnRenamed("header_line", "line_no"),
                                  ["file_id", "line_no"], "left_semi")
    else:
        pairs = keys.collect()
        files = sorted({r.file_id for r in pairs})
        starts = sorted({r.header_line for r in pairs})
        candidates = lines.where(F.col("file_id").isin(files) & F.col("line_no").isin(starts))
        header_lines = candidates.join(
            F.broadcast(keys.withColumnRenamed("header_line", "line_no")),
            ["file_id", "line_no"], "left_semi")
    # (file_id, line_no) repeats only as exact copies, so any copy will do.
    headers = (header_lines.groupBy("file_id", "line_no").agg(F.first("cells").alias("header"))
               .select("file_id", F.col("line_no").alias("header_line"), "header"))
    if keys is None:
        return headers, False
    return collect_small(headers, PUSHED_HEADER_KEYS), True


def _mapped(header: Column) -> Column:
    return F.transform(header, canonical_of)


def _rightmost_position(mapped: Column, column: str) -> Column:
    """0-based position of the rightmost header cell naming ``column``, or NULL."""
    from_end = F.array_position(F.reverse(mapped), F.lit(column))
    return F.when(from_end > 0, (F.size(mapped) - from_end).cast("int"))


def header_positions(headers: DataFrame) -> DataFrame:
    """Per file, the bound cell position of each canonical column (NULL if absent).

    The header is mapped to canonical names once, in its own projection, and
    the ten positions are read off that array.
    """
    mapped = headers.select("file_id", "header_line", _mapped(F.col("header")).alias("mapped"))
    return mapped.select(
        "file_id",
        "header_line",
        *[_rightmost_position(F.col("mapped"), c).alias(f"pos_{c}") for c in DELAY_COLUMNS],
    )


def header_map(lines: DataFrame) -> DataFrame:
    """One row per file and canonical column found: ``file_id, column_name, position``."""
    positions = header_positions(file_headers(lines))
    stacked = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"pos_{c}").alias("position"))
        for c in DELAY_COLUMNS
    ])
    return (positions.select("file_id", F.inline(stacked))
            .where(F.col("position").isNotNull()))


def conform_lines(lines: DataFrame, positions: DataFrame | None = None) -> DataFrame:
    """Every non-header line as ``file_id, line_no`` and the ten canonical text columns.

    A cell that is NULL or '' gives NULL; other text is kept byte for byte.
    Short lines give NULL for missing cells, extra cells are ignored and a
    blank line (no cells) gives ten NULLs.
    """
    if positions is None:
        headers, collected = file_headers_bounded(lines)
        positions = header_positions(headers)
        small = F.broadcast(positions) if collected else bounded_broadcast(positions)
    else:
        small = bounded_broadcast(positions)
    # Header lines are removed before binding, by an anti join on the lines
    # side. A filter would not do: predicates of later steps (such as a strict
    # cast of report_date) may be pushed into the same filter and evaluated on
    # the header text first.
    header_keys = small.select("file_id", F.col("header_line").alias("line_no"))
    body_lines = lines.join(header_keys, ["file_id", "line_no"], "left_anti")
    body = body_lines.join(small.drop("header_line"), "file_id")
    cells = F.col("cells")

    def cell_at(c: str) -> Column:
        pos = F.col(f"pos_{c}")
        return F.nullif(F.try_element_at(cells, pos + 1), F.lit("")).alias(c)

    return body.select(
        F.col("file_id").cast("bigint").alias("file_id"),
        F.col("line_no").cast("bigint").alias("line_no"),
        *[cell_at(c) for c in DELAY_COLUMNS],
    )


def header_drift_report(lines: DataFrame) -> DataFrame:
    """Per file: the raw header and which canonical columns it lacks, repeats or cannot name."""
    headers = file_headers(lines).select("file_id", "header", _mapped(F.col("header")).alias("m"))
    h = F.col("header")
    mapped = F.col("m")
    canon = F.array(*[F.lit(c) for c in DELAY_COLUMNS])
    return headers.select(
        F.col("file_id").cast("bigint").alias("file_id"),
        h.alias("header"),
        # array_contains gives NULL, not false, when the array holds NULLs
        # (cells naming no column), hence the coalesce.
        F.sort_array(F.filter(
            canon, lambda c: ~F.coalesce(F.array_contains(mapped, c), F.lit(False)))).alias("missing"),
        F.sort_array(F.filter(
            canon, lambda c: F.size(F.filter(mapped, lambda m: m == c)) >= 2)).alias("doubled"),
        F.sort_array(F.filter(
            F.arrays_zip(h.alias("cell"), mapped.alias("name")), lambda z: z["name"].isNull())
            .getField("cell")).alias("unknown"),
    )


def ragged_delay_lines(lines: DataFrame) -> DataFrame:
    """Per file: header width and how many other lines are blank, short or long."""
    found, collected = file_headers_bounded(lines)
    headers = found.select(
        "file_id", "header_line", F.size("header").cast("int").alias("header_width"))
    small = F.broadcast(headers) if collected else bounded_broadcast(headers)
    width = F.col("header_width")
    n = F.size("cells")
    counts = (lines.join(small, "file_id")
              .where(F.col("line_no") != F.col("header_line"))
              .groupBy("file_id")
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.count(F.when(n == 0, 1)).alias("blank"),
                   F.count(F.when((n >= 1) & (n < width), 1)).alias("short"),
                   F.count(F.when(n > width, 1)).alias("long")))
    return (small.join(counts, "file_id", "left")
            .select(F.col("file_id").cast("bigint").alias("file_id"), "header_width",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ["lines", "blank", "short", "long"]]))


def repeated_delay_records(conformed: DataFrame) -> DataFrame:
    """Groups of lines in one file equal in all ten columns (NULL equal to NULL)."""
    return (conformed.groupBy("file_id", *DELAY_COLUMNS)
            .agg(F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("file_id", "first_line", "copies"))
