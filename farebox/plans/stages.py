"""Layer refresh stages: bronze loads, silver and gold rebuilds, and the reports.

Each stage takes a ``Lakehouse`` and DataFrames, stages every output in full
and then publishes it (see ``farebox.plans.lakehouse``).

Silver and gold can be rebuilt or brought up to date. Every table remembers the
versions of the tables it was built from and is left alone while they stay.
Silver delay follows bronze delay load by load: only new loads are cleaned, and
their sums per route join those of all other loads, from which the delay
results and the cross-reference are merged.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators import delays, reconcile, schedule, silver
from farebox.operators.lineage import BRONZE_DELAY_COLUMNS, load_timestamp
from farebox.plans.lakehouse import LOAD, Lakehouse, Staged
from farebox.sources.tables import GTFS_COLUMNS, GTFS_TABLE_ORDER

SILVER_TABLES = ["routes", "trips", "stop_times", "delay", "route_xref"]
GOLD_TABLES = ["avg_stops_per_route", "route_trip_counts", "avg_delay", "avg_delay_by_route"]


def gtfs_snapshot_load(lake: Lakehouse, sources: Mapping[str, DataFrame],
                       ingested_at: dt.datetime | None = None, built_from: dict | None = None) -> DataFrame:
    """Replace the four bronze GTFS tables whole, all or none.

    ``built_from`` names the feed they come from, for later comparison. ``sources`` maps 'routes', 'trips', 'stops', 'stop_times' to all-text
    DataFrames in file column order. All four are staged before any is
    published, so a source that fails to read changes nothing.
    """
    missing = [t for t in GTFS_TABLE_ORDER if t not in sources]
    if missing:
        raise FileNotFoundError(f"GTFS snapshot lacks {', '.join(missing)}")
    stamp = F.lit(ingested_at or load_timestamp()).cast("timestamp").alias("_ingested_at")
    staged = [lake.stage("bronze", t, sources[t].select(*GTFS_COLUMNS[t], stamp), built_from=built_from)
              for t in GTFS_TABLE_ORDER]
    lake.publish(*staged)
    rows = [(s.table, s.rows) for s in staged]
    return lake.spark.createDataFrame(rows, "table_name string, rows_loaded bigint")


def delay_year_replace(lake: Lakehouse, bronze_rows: DataFrame, years: list[int]) -> DataFrame:
    """Replace the bronze delay rows of ``years``; other years stay as they are.

    ``bronze_rows`` are the new rows of those years (with ``_year``). A listed
    year without rows ends up empty. All years are staged in one write and
    published together.
    """
    years = sorted(set(int(y) for y in years))
    lake.create_layers()
    rows = bronze_rows.where(F.col("_year").isin(years)).select(*BRONZE_DELAY_COLUMNS)
    staged = lake.stage_partitions("bronze", "delay", rows, "_year", years)
    lake.publish(staged)
    out = [(y, staged.partitions.get(y, 0)) for y in years]
    return lake.spark.createDataFrame(out, "year int, rows_loaded bigint")


def load_counts(lake: Lakehouse) -> DataFrame:
    """Rows held per bronze GTFS table (year NULL) and per year of bronze delay."""
    spark = lake.spark
    gtfs = [(t, None, lake.table("bronze", t).count()) for t in GTFS_TABLE_ORDER]
    per_table = spark.createDataFrame(gtfs, "table_name string, year int, rows bigint")
    per_year = lake.delay_year_counts().select(F.lit("delay").alias("table_name"), "year", "rows")
    return per_table.unionByName(per_year)


def merge_loads(lake: Lakehouse, years: list[int]) -> DataFrame:
    """Rewrite the bronze delay rows of ``years`` as one load, after a stream has left many small ones."""
    return delay_year_replace(lake, lake.table("bronze", "delay").where(F.col("_year").isin(years)), years)


def _stage_cleaned(lake: Lakehouse, table: str, bronze: DataFrame, set_aside: bool, keep: Sequence[str] = (),
                   **options) -> list[Staged]:
    """Cleaned rows for silver, then what the quarantine holds instead of before."""
    if not set_aside:
        columns = silver.SILVER_COLUMNS[table](silver.StrictCasts())
        return [lake.stage("silver", table, bronze.select(*columns, *keep), **options),
                *lake.emptied("quarantine", table, options.get("drops"))]
    rows = silver.split_failing(bronze, table, keep)
    aside = ["failing_columns", "bronze_row"]
    kept = [c for c in rows.columns if c not in (*aside, "_failed")]
    return lake.stage_split(table, rows, kept, [*aside, *(("year", *keep) if keep else ())], **options)


def _build_table(lake: Lakehouse, table: str, changed_only: bool, set_aside: bool) -> None:
    """Silver routes, trips or stop times from the bronze table of that name."""
    sources = lake.changed(f"bronze.{table}")
    if not (changed_only and lake.built_from("silver", table) == sources):
        # Trips and stop times are bucketed by trip_id, so the gold join of the two
        # (and anything grouped by trip) reads them already partitioned.
        lake.publish(*_stage_cleaned(lake, table, lake.table("bronze", table), set_aside, built_from=sources,
                                     bucket_by=None if table == "routes" else "trip_id"))


def build_delay(lake: Lakehouse, changed_only: bool = False, set_aside: bool = False) -> None:
    """Silver delay and its sums per route, from all loads of bronze delay or from those not cleaned yet."""
    wanted = lake.loads("bronze", "delay")
    held = lake.loads("silver", "delay") if changed_only else set()
    if changed_only and held == wanted and lake.exists("silver", "delay"):
        return
    bronze = lake.table("bronze", "delay", with_loads=True)
    if held:
        new = [f"{year}/{load}" for year, load in wanted - held]
        bronze = bronze.where(F.concat_ws("/", "_year", LOAD).isin(new))
    options = {"year_column": "year", "drops": held - wanted if changed_only else None, "loads": wanted - held}
    staged = _stage_cleaned(lake, "delay", bronze, set_aside, [LOAD], **options)
    sums = delays.delay_sums(staged[0].frame, "year", LOAD)
    lake.publish(*staged, lake.stage("sums", "delay_routes", sums, **options))


def _build_xref(lake: Lakehouse, changed_only: bool) -> None:
    sources = lake.changed("silver.routes", "sums.delay_routes")
    if not (changed_only and lake.built_from("silver", "route_xref") == sources):
        routes = lake.table("sums", "delay_routes").where(delays.has_route())
        xref = reconcile.xref_for_routes(routes, lake.table("silver", "routes"))
        lake.publish(lake.stage("silver", "route_xref", xref, built_from=sources))


def build_silver(lake: Lakehouse, changed_only: bool = False, set_aside: bool = False) -> None:
    """Build silver from bronze, the cross-reference last.

    ``changed_only`` leaves alone what nothing has changed for. With
    ``set_aside``, bronze rows that fail a cast go to the quarantine table of
    the same name, with all their failing columns, and the others are loaded.
    Otherwise such a row stops the job at its table, whose old version stays;
    tables already published stay published.
    """
    for table in ("routes", "trips", "stop_times"):
        _build_table(lake, table, changed_only, set_aside)
    build_delay(lake, changed_only, set_aside)
    _build_xref(lake, changed_only)


def silver_stage(lake: Lakehouse, changed_only: bool = False) -> DataFrame:
    """Rebuild silver from bronze, or bring it up to date; rows per table."""
    build_silver(lake, changed_only)
    counts = [(table, lake.table("silver", table).count()) for table in SILVER_TABLES]
    return lake.spark.createDataFrame(counts, "table_name string, rows bigint")


def silver_quarantine(lake: Lakehouse) -> DataFrame:
    """Rebuild silver, setting rows aside that fail a cast; rows loaded and set aside per table."""
    build_silver(lake, set_aside=True)
    counts = [(table, lake.table("silver", table).count(),
               lake.table("quarantine", table).count() if lake.exists("quarantine", table) else 0)
              for table in SILVER_TABLES]
    return lake.spark.createDataFrame(counts, "table_name string, rows bigint, quarantined bigint")


GOLD_SOURCES = {
    "avg_stops_per_route": ("silver.routes", "silver.trips", "silver.stop_times"),
    "route_trip_counts": ("silver.routes", "silver.trips"),
    "avg_delay": ("sums.delay_routes",),
    "avg_delay_by_route": ("sums.delay_routes",),
}


def gold_tables(lake: Lakehouse) -> dict[str, DataFrame]:
    """The four gold results as DataFrames over the silver tables and the delay sums."""
    routes, trips, stop_times = (lake.table("silver", t) for t in ("routes", "trips", "stop_times"))
    sums = lake.table("sums", "delay_routes")
    return {
        "avg_stops_per_route": schedule.avg_stops_per_route(schedule.stops_per_route(routes, trips, stop_times)),
        "route_trip_counts": schedule.route_trip_counts(routes, trips),
        "avg_delay": delays.avg_from_sums(sums),
        "avg_delay_by_route": delays.avg_by_route_from_sums(sums),
    }


def gold_stage(lake: Lakehouse, changed_only: bool = False) -> DataFrame:
    """Rebuild the gold tables from silver, or only those with changed sources, and publish them together."""
    sources = {table: lake.changed(*names) for table, names in GOLD_SOURCES.items()}
    staged = [lake.stage("gold", table, df, built_from=sources[table]) for table, df in gold_tables(lake).items()
              if not (changed_only and lake.built_from("gold", table) == sources[table])]
    if staged:
        lake.publish(*staged)
    counts = {table: lake.table("gold", table).count() for table in GOLD_TABLES}
    return lake.spark.createDataFrame(list(counts.items()), "table_name string, rows bigint")


def gold_reports(lake: Lakehouse, top_k: int = 10, min_records: int = 100) -> DataFrame:
    """The read-only report set, one row per reported line, from stored gold tables."""
    def g(table: str) -> DataFrame:
        return lake.table("gold", table)

    def value(column: str):
        return F.col(column).cast("decimal(20,2)").alias("value")

    q1 = g("avg_stops_per_route").select(
        F.lit("q1").alias("report"), F.lit(None).cast("string").alias("label"),
        value("avg_stops_per_route"), F.col("routes_counted").cast("bigint").alias("records"))
    q2 = schedule.top_scheduled_routes(g("route_trip_counts"), top_k).select(
        F.lit("q2").alias("report"), F.col("route_short_name").alias("label"),
        value("trip_count"), F.lit(None).cast("bigint").alias("records"))
    q3 = g("avg_delay").select(
        F.lit("q3").alias("report"), F.lit(None).cast("string").alias("label"),
        value("avg_delay_minutes"), F.col("delay_records").cast("bigint").alias("records"))
    worst = delays.least_reliable_routes(g("avg_delay_by_route"), min_records, top_k).select(
        F.lit("least_reliable").alias("report"), F.col("route").alias("label"),
        value("avg_delay_minutes"), F.col("delay_records").cast("bigint").alias("records"))
    return q1.unionByName(q2).unionByName(q3).unionByName(worst)
