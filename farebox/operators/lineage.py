"""Bronze delay rows: conformed lines of each year's chosen file, with lineage.

The file for a year is chosen from the catalog (see
``farebox.sources.catalog.pick_delay_resources``) and matched to its landed
file through ``delay_files.resource_id``. The year stamped on a row is the
year of that choice, never the report date, so late reports keep their
file's year and the rolling file counts as its rolling year.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.delay_headers import DELAY_COLUMNS, conform_lines
from farebox.operators.joins import bounded_broadcast, collect_small
from farebox.sources.catalog import DELAY_PACKAGE, FULL_YEARS, ROLLING_NAME, pick_delay_resources

LINEAGE_COLUMNS = ["_year", "_source_file", "_resource_last_modified", "_ingested_at"]
BRONZE_DELAY_COLUMNS = DELAY_COLUMNS + LINEAGE_COLUMNS


def chosen_delay_files(packages: DataFrame, delay_files: DataFrame,
                       years: Iterable[int] = FULL_YEARS, package: str = DELAY_PACKAGE,
                       rolling_name: str = ROLLING_NAME) -> DataFrame:
    """``file_id, _year, _source_file, _resource_last_modified`` of each chosen file."""
    picked = pick_delay_resources(packages, years, package, rolling_name)
    return delay_files.join(picked, "resource_id").select(
        F.col("file_id").cast("bigint").alias("file_id"),
        F.col("year").cast("int").alias("_year"),
        F.col("name").alias("_source_file"),
        F.col("last_modified").alias("_resource_last_modified"),
    )


def load_timestamp() -> dt.datetime:
    """One load time, shared by every row written in one load."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def stamp_lineage(conformed: DataFrame, chosen: DataFrame,
                  ingested_at: dt.datetime | None = None, chosen_is_small: bool = False) -> DataFrame:
    """Keep conformed rows of chosen files and add the lineage columns.

    ``chosen_is_small`` says the caller has already bounded ``chosen`` (and
    hinted it); otherwise its size is checked before it is broadcast.
    """
    ingested_at = ingested_at or load_timestamp()
    rows = conformed.join(chosen if chosen_is_small else bounded_broadcast(chosen), "file_id")
    return rows.select(*DELAY_COLUMNS, "_year", "_source_file", "_resource_last_modified",
                       F.lit(ingested_at).cast("timestamp").alias("_ingested_at"))


def delay_lineage(lines: DataFrame, delay_files: DataFrame, packages: DataFrame,
                  years: Iterable[int] = FULL_YEARS, ingested_at: dt.datetime | None = None,
                  package: str = DELAY_PACKAGE, rolling_name: str = ROLLING_NAME) -> DataFrame:
    """Bronze delay rows for ``years`` straight from the landed lines."""
    chosen = chosen_delay_files(packages, delay_files, years, package, rolling_name)
    # One row per chosen file (at most a few per year): fetched once, then broadcast.
    small = collect_small(chosen)
    chosen = bounded_broadcast(chosen) if small is None else F.broadcast(small)
    # Only lines of chosen files are bound, so other files cost one filter.
    kept = lines.join(chosen.select("file_id"), "file_id", "left_semi")
    return stamp_lineage(conform_lines(kept), chosen, ingested_at, chosen_is_small=True)
