"""Layer jobs over the raw tables of a folder, each in a fresh lakehouse.

The raw tables stand for the loaded sources: the GTFS tables for the feed's
files and the delay lines for the landed delay files. Loads from landed files
on storage are in ``farebox.plans.refresh``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.lineage import chosen_delay_files, delay_lineage, load_timestamp
from farebox.plans import stages
from farebox.plans.delay_jobs import DELAY_SQL
from farebox.plans.inputs import fresh_lakehouse
from farebox.plans.lakehouse import Lakehouse
from farebox.sources.catalog import FULL_YEARS
from farebox.sources.tables import (
    GTFS_TABLE_ORDER,
    read_catalog,
    read_delay_files,
    read_delay_lines,
    read_gtfs,
)


def chosen_years(spark: SparkSession, folder: str, years: Iterable[int]) -> list[int]:
    """Requested years that have a chosen landed file (at most one row per year)."""
    chosen = chosen_delay_files(read_catalog(spark, folder), read_delay_files(spark, folder), years)
    return sorted(int(r[0]) for r in chosen.select("_year").distinct().collect())


def load_gtfs(lake: Lakehouse, spark: SparkSession, folder: str) -> DataFrame:
    sources = {t: read_gtfs(spark, folder, t) for t in GTFS_TABLE_ORDER}
    return stages.gtfs_snapshot_load(lake, sources)


def load_delay_years(lake: Lakehouse, spark: SparkSession, folder: str,
                     years: Iterable[int] = FULL_YEARS) -> DataFrame:
    years = list(years)
    rows = delay_lineage(read_delay_lines(spark, folder), read_delay_files(spark, folder),
                         read_catalog(spark, folder), years, load_timestamp())
    return stages.delay_year_replace(lake, rows, chosen_years(spark, folder, years))


def load_bronze(lake: Lakehouse, spark: SparkSession, folder: str,
                years: Iterable[int] = FULL_YEARS) -> None:
    load_gtfs(lake, spark, folder)
    load_delay_years(lake, spark, folder, years)


def gtfs_snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    return load_gtfs(fresh_lakehouse(spark, "gtfs-load", with_bronze=True), spark, folder)


def delay_year_replace(spark: SparkSession, folder: str,
                       years: Iterable[int] = FULL_YEARS) -> DataFrame:
    return load_delay_years(fresh_lakehouse(spark, "delay-load", with_bronze=True), spark, folder, years)


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    lake = fresh_lakehouse(spark, "load-counts", with_bronze=True)
    load_bronze(lake, spark, folder)
    return stages.load_counts(lake)


def reload_one_year(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """Full bronze load, then a reload of ``year`` alone; rows per year afterwards."""
    lake = fresh_lakehouse(spark, "reload-year", with_bronze=True)
    load_bronze(lake, spark, folder)
    load_delay_years(lake, spark, folder, [year])
    return lake.delay_year_counts()


def silver_stage(spark: SparkSession, folder: str) -> DataFrame:
    lake = fresh_lakehouse(spark, "silver-stage", with_bronze=True)
    load_bronze(lake, spark, folder)
    return stages.silver_stage(lake)


def gold_stage(spark: SparkSession, folder: str) -> DataFrame:
    lake = fresh_lakehouse(spark, "gold-stage", with_bronze=True)
    load_bronze(lake, spark, folder)
    stages.silver_stage(lake)
    return stages.gold_stage(lake)


def gold_reports(spark: SparkSession, folder: str) -> DataFrame:
    lake = fresh_lakehouse(spark, "gold-reports", with_bronze=True)
    load_bronze(lake, spark, folder)
    stages.silver_stage(lake)
    stages.gold_stage(lake)
    return stages.gold_reports(lake)


# Reference SQL (DuckDB) over the raw tables registered as views under their
# names: the row counts each load or stage reports.

GTFS_SNAPSHOT_LOAD_SQL = """
SELECT 'routes' AS table_name, CAST(count(*) AS BIGINT) AS rows_loaded FROM gtfs_routes
UNION ALL SELECT 'trips', count(*) FROM gtfs_trips
UNION ALL SELECT 'stops', count(*) FROM gtfs_stops
UNION ALL SELECT 'stop_times', count(*) FROM gtfs_stop_times
"""

DELAY_YEAR_REPLACE_SQL = DELAY_SQL + """
SELECT ch._year AS year, CAST(count(c.file_id) AS BIGINT) AS rows_loaded
FROM chosen ch LEFT JOIN conformed c ON c.file_id = ch.file_id
GROUP BY ch._year
"""

LOAD_COUNTS_SQL = """
SELECT 'routes' AS table_name, CAST(NULL AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS rows
FROM gtfs_routes
UNION ALL SELECT 'trips', NULL, count(*) FROM gtfs_trips
UNION ALL SELECT 'stops', NULL, count(*) FROM gtfs_stops
UNION ALL SELECT 'stop_times', NULL, count(*) FROM gtfs_stop_times
UNION ALL SELECT * FROM (""" + DELAY_SQL + """
    SELECT 'delay', CAST(_year AS INTEGER), CAST(count(*) AS BIGINT) FROM bronze GROUP BY _year)
"""

RELOAD_ONE_YEAR_SQL = DELAY_SQL + """
SELECT CAST(_year AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS rows FROM bronze GROUP BY _year
"""

SILVER_STAGE_SQL = DELAY_SQL + """
SELECT 'routes' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM gtfs_routes
UNION ALL SELECT 'trips', count(*) FROM gtfs_trips
UNION ALL SELECT 'stop_times', count(*) FROM gtfs_stop_times
UNION ALL SELECT 'delay', count(*) FROM delay
UNION ALL SELECT 'route_xref', count(*) FROM xref
"""

GOLD_STAGE_SQL = DELAY_SQL + """
, trips AS (SELECT route_id, trip_id FROM gtfs_trips),
spr AS (SELECT r.route_id FROM routes r JOIN trips t ON t.route_id = r.route_id
        JOIN gtfs_stop_times st ON st.trip_id = t.trip_id GROUP BY r.route_id),
rtc AS (SELECT 1 FROM routes r JOIN trips t ON t.route_id = r.route_id
        GROUP BY r.route_id, r.route_short_name, r.route_long_name),
adr AS (SELECT route FROM delay WHERE min_delay IS NOT NULL AND route IS NOT NULL GROUP BY route)
SELECT 'avg_stops_per_route' AS table_name, CAST(1 AS BIGINT) AS rows
UNION ALL SELECT 'route_trip_counts', (SELECT count(*) FROM rtc)
UNION ALL SELECT 'avg_delay', 1
UNION ALL SELECT 'avg_delay_by_route', (SELECT count(*) FROM adr)
"""

GOLD_REPORTS_SQL = DELAY_SQL + """
, trips AS (SELECT route_id, trip_id FROM gtfs_trips),
spr AS (SELECT r.route_id, count(DISTINCT st.stop_id) AS c
        FROM routes r JOIN trips t ON t.route_id = r.route_id
        JOIN gtfs_stop_times st ON st.trip_id = t.trip_id GROUP BY r.route_id),
q1 AS (SELECT CAST(sum(c) AS BIGINT) AS s, count(*) AS n FROM spr),
rtc AS (SELECT r.route_id, r.route_short_name, r.route_long_name, count(*) AS n
        FROM routes r JOIN trips t ON t.route_id = r.route_id GROUP BY 1, 2, 3),
q2 AS (SELECT route_short_name, n FROM rtc
       ORDER BY n DESC, route_id, route_short_name NULLS FIRST, route_long_name NULLS FIRST LIMIT 10),
q3 AS (SELECT CAST(sum(min_delay) AS BIGINT) AS s, count(*) AS n FROM delay WHERE min_delay IS NOT NULL),
by_route AS (SELECT route, CAST(sum(min_delay) AS BIGINT) AS s, count(*) AS n FROM delay
             WHERE min_delay IS NOT NULL AND route IS NOT NULL GROUP BY route),
worst AS (SELECT route, CASE WHEN n > 0 THEN CAST(sign(s) * ((200 * abs(s) + n) // (2 * n)) / 100.0
                                                  AS DECIMAL(20, 2)) END AS avg, n
          FROM by_route WHERE n >= 100 ORDER BY avg DESC, route LIMIT 10)
SELECT 'q1' AS report, CAST(NULL AS VARCHAR) AS label,
       CASE WHEN n > 0 THEN CAST(sign(s) * ((200 * abs(s) + n) // (2 * n)) / 100.0 AS DECIMAL(20, 2)) END
           AS value,
       CAST(n AS BIGINT) AS records FROM q1
UNION ALL SELECT 'q2', route_short_name, CAST(n AS DECIMAL(20, 2)), NULL FROM q2
UNION ALL SELECT 'q3', NULL,
       CASE WHEN n > 0 THEN CAST(sign(s) * ((200 * abs(s) + n) // (2 * n)) / 100.0 AS DECIMAL(20, 2)) END,
       CAST(n AS BIGINT) FROM q3
UNION ALL SELECT 'least_reliable', route, avg, CAST(n AS BIGINT) FROM worst
"""
