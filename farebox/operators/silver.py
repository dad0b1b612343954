"""Silver cleaning: typed, trimmed tables from the all-text bronze tables.

Every function keeps one output row per input row (repeats kept, nothing
dropped) and uses only built-in column expressions, so each is a single
narrow projection that stays in whole-stage code generation and needs no
shuffle.

A value that fails a cast fails the job. ``split_failing`` notes the failing
columns of each row instead, so that such rows can be set aside.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import (
    blank_to_null,
    date_or_null,
    int_or_null,
    leading_number,
    strict_date,
    strict_int,
    trimmed_or_null,
)


class StrictCasts:
    """Casts that fail the job at a value they do not accept. ``what`` is table and column."""

    def integer(self, value: Column, what: str) -> Column:
        return strict_int(value, what)

    def date(self, value: Column, what: str) -> Column:
        return strict_date(value, what)


class NotedCasts(StrictCasts):
    """Casts that give NULL for a value they do not accept, and note its column in ``failing``."""

    def __init__(self) -> None:
        self.failing: list[Column] = []

    def _noted(self, value: Column, cast: Column, what: str) -> Column:
        self.failing.append(F.when(value.isNotNull() & cast.isNull(), F.lit(what.split(".")[1])))
        return cast

    def integer(self, value: Column, what: str) -> Column:
        return self._noted(value, int_or_null(value), what)

    def date(self, value: Column, what: str) -> Column:
        return self._noted(value, date_or_null(value), what)


def route_columns(casts: StrictCasts) -> list[Column]:
    return [
        F.col("route_id"),
        trimmed_or_null(F.col("route_short_name")).alias("route_short_name"),
        trimmed_or_null(F.col("route_long_name")).alias("route_long_name"),
        casts.integer(F.col("route_type"), "routes.route_type").alias("route_type"),
    ]


def trip_columns(casts: StrictCasts) -> list[Column]:
    direction = blank_to_null(F.col("direction_id"))
    return [*map(F.col, ("route_id", "trip_id", "service_id")),
            casts.integer(direction, "trips.direction_id").alias("direction_id")]


def stop_time_columns(casts: StrictCasts) -> list[Column]:
    return [F.col("trip_id"), F.col("stop_id"),
            casts.integer(F.col("stop_sequence"), "stop_times.stop_sequence").alias("stop_sequence")]


def delay_columns(casts: StrictCasts) -> list[Column]:
    return [
        casts.date(F.col("report_date"), "delay.report_date").alias("report_date"),
        leading_number(F.col("route")).alias("route"),
        F.col("time"),
        F.col("day"),
        trimmed_or_null(F.col("location")).alias("location"),
        trimmed_or_null(F.col("incident")).alias("incident"),
        casts.integer(F.col("min_delay"), "delay.min_delay").alias("min_delay"),
        casts.integer(F.col("min_gap"), "delay.min_gap").alias("min_gap"),
        trimmed_or_null(F.col("direction")).alias("direction"),
        casts.integer(F.col("vehicle"), "delay.vehicle").alias("vehicle"),
        F.col("_year").cast("int").alias("year"),
    ]


SILVER_COLUMNS = {"routes": route_columns, "trips": trip_columns, "stop_times": stop_time_columns,
                  "delay": delay_columns}


def clean_routes(routes: DataFrame) -> DataFrame:
    """Keep route_id as is, trim both names (blank to NULL), cast route_type."""
    return routes.select(*route_columns(StrictCasts()))


def clean_trips(trips: DataFrame) -> DataFrame:
    """Keep three identifiers; exactly '' direction becomes NULL, then int."""
    return trips.select(*trip_columns(StrictCasts()))


def clean_stop_times(stop_times: DataFrame) -> DataFrame:
    """Trip, stop and integer sequence; clock times (which pass 24:00) are dropped."""
    return stop_times.select(*stop_time_columns(StrictCasts()))


def clean_delay(bronze_delay: DataFrame) -> DataFrame:
    """Typed delay records, one per bronze row, route reduced to its leading number."""
    return bronze_delay.select(*delay_columns(StrictCasts()))


def split_failing(bronze: DataFrame, table: str, keep: Sequence[str] = ()) -> DataFrame:
    """Silver columns of every row, those to ``keep``, and what tells rows that fail a cast apart.

    ``_failed`` marks them; ``failing_columns`` names all their columns that fail and
    ``bronze_row`` holds them unchanged. Both are NULL for all other rows.
    """
    casts = NotedCasts()
    cleaned = SILVER_COLUMNS[table](casts)
    failing = F.filter(F.array(*casts.failing), lambda name: name.isNotNull())
    row = F.struct(*[c for c in bronze.columns if c not in keep])
    marked = bronze.select(*cleaned, *keep, failing.alias("failing_columns"), row.alias("bronze_row"))
    failed = F.size("failing_columns") > 0
    return marked.withColumns({"_failed": failed, "bronze_row": F.when(failed, F.col("bronze_row")),
                               "failing_columns": F.when(failed, F.col("failing_columns"))})
