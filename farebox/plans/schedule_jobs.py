"""Schedule jobs over the GTFS tables of a folder; each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import quality, schedule
from farebox.plans.inputs import (
    bronze_gtfs,
    fresh_lakehouse,
    silver_routes,
    silver_stop_times,
    silver_trips,
)
from farebox.sources.tables import GTFS_TABLE_ORDER


def _silver(spark: SparkSession, folder: str):
    return silver_routes(spark, folder), silver_trips(spark, folder), silver_stop_times(spark, folder)


def clean_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver routes (replacing the old table) and read it back."""
    lake = fresh_lakehouse(spark, "clean-routes")
    lake.write("silver", "routes", silver_routes(spark, folder))
    return lake.table("silver", "routes")


def clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver trips and read it back."""
    lake = fresh_lakehouse(spark, "clean-trips")
    lake.write("silver", "trips", silver_trips(spark, folder))
    return lake.table("silver", "trips")


def clean_stop_times(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver stop times and read it back."""
    lake = fresh_lakehouse(spark, "clean-stop-times")
    lake.write("silver", "stop_times", silver_stop_times(spark, folder))
    return lake.table("silver", "stop_times")


def stops_per_route(spark: SparkSession, folder: str) -> DataFrame:
    return schedule.stops_per_route(*_silver(spark, folder))


def avg_stops_per_route(spark: SparkSession, folder: str) -> DataFrame:
    """Q1, written to gold and read back."""
    lake = fresh_lakehouse(spark, "avg-stops")
    lake.write("gold", "avg_stops_per_route",
               schedule.avg_stops_per_route(schedule.stops_per_route(*_silver(spark, folder))))
    return lake.table("gold", "avg_stops_per_route")


def route_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Q2 ranking, written to gold and read back in rank order."""
    lake = fresh_lakehouse(spark, "trip-counts")
    lake.write("gold", "route_trip_counts",
               schedule.route_trip_counts(silver_routes(spark, folder), silver_trips(spark, folder)))
    return lake.table("gold", "route_trip_counts").orderBy(
        F.desc("trip_count"), "route_id", F.asc_nulls_first("route_short_name"),
        F.asc_nulls_first("route_long_name"))


def top_scheduled_routes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    counts = schedule.route_trip_counts(silver_routes(spark, folder), silver_trips(spark, folder))
    return schedule.top_scheduled_routes(counts, k)


def stops_per_trip(spark: SparkSession, folder: str) -> DataFrame:
    return schedule.stops_per_trip(*_silver(spark, folder))


def busiest_stops(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return schedule.busiest_stops(*_silver(spark, folder), k=k)


def stop_events_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled stop events and trips per service hour, for service-span planning."""
    return schedule.stop_events_by_hour(bronze_gtfs(spark, folder, "stop_times"))


def route_stop_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each route's stops that the stops file lists, for feed validation."""
    return schedule.route_stop_coverage(*_silver(spark, folder), bronze_gtfs(spark, folder, "stops"))


def stop_headways(spark: SparkSession, folder: str) -> DataFrame:
    """How long riders wait between departures at each stop."""
    return schedule.stop_headways(silver_trips(spark, folder), bronze_gtfs(spark, folder, "stop_times"))


def trips_by_service_direction(spark: SparkSession, folder: str) -> DataFrame:
    return schedule.trips_by_service_direction(silver_routes(spark, folder),
                                               silver_trips(spark, folder))


def approx_stops_per_route(spark: SparkSession, folder: str) -> DataFrame:
    return schedule.approx_stops_per_route(*_silver(spark, folder))


def approx_avg_stops_per_route(spark: SparkSession, folder: str) -> DataFrame:
    return schedule.approx_avg_stops_per_route(
        schedule.approx_stops_per_route(*_silver(spark, folder)))


def routes_without_stop_times(spark: SparkSession, folder: str) -> DataFrame:
    return quality.routes_without_stop_times(*_silver(spark, folder))


def orphan_trips(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_trips(silver_trips(spark, folder), silver_routes(spark, folder))


def orphan_stop_times(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_stop_times(silver_stop_times(spark, folder), silver_trips(spark, folder))


def unknown_stop_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unknown_stop_ids(bronze_gtfs(spark, folder, "stop_times"),
                                    bronze_gtfs(spark, folder, "stops"))


def repeated_gtfs_rows(spark: SparkSession, folder: str) -> DataFrame:
    parts = [quality.repeated_rows(bronze_gtfs(spark, folder, t), t) for t in GTFS_TABLE_ORDER]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def short_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.short_name_collisions(silver_routes(spark, folder))


# Reference SQL (DuckDB) over the raw tables registered as views under their
# names. Each statement restates a job's result in plain SQL, as a test of
# the Spark plan.

SILVER_GTFS_SQL = """
WITH routes AS (
    SELECT route_id,
           nullif(trim(route_short_name, ' '), '') AS route_short_name,
           nullif(trim(route_long_name, ' '), '') AS route_long_name,
           CAST(trim(route_type, ' ') AS INTEGER) AS route_type
    FROM gtfs_routes),
trips AS (
    SELECT route_id, trip_id, service_id,
           CAST(trim(nullif(direction_id, ''), ' ') AS INTEGER) AS direction_id
    FROM gtfs_trips),
stop_times AS (
    SELECT trip_id, stop_id, CAST(trim(stop_sequence, ' ') AS INTEGER) AS stop_sequence
    FROM gtfs_stop_times),
joined AS (
    SELECT r.route_id, t.trip_id, st.stop_id
    FROM routes r
    JOIN trips t ON t.route_id = r.route_id
    JOIN stop_times st ON st.trip_id = t.trip_id),
stops_per_route AS (
    SELECT route_id, count(DISTINCT stop_id) AS stop_count FROM joined GROUP BY route_id),
route_trip_counts AS (
    SELECT r.route_id, r.route_short_name, r.route_long_name, count(*) AS trip_count
    FROM routes r JOIN trips t ON t.route_id = r.route_id
    GROUP BY r.route_id, r.route_short_name, r.route_long_name)
"""

CLEAN_ROUTES_SQL = SILVER_GTFS_SQL + "SELECT * FROM routes"
CLEAN_TRIPS_SQL = SILVER_GTFS_SQL + "SELECT * FROM trips"
CLEAN_STOP_TIMES_SQL = SILVER_GTFS_SQL + "SELECT * FROM stop_times"
STOPS_PER_ROUTE_SQL = SILVER_GTFS_SQL + "SELECT route_id, CAST(stop_count AS BIGINT) AS stop_count FROM stops_per_route"

AVG_STOPS_PER_ROUTE_SQL = SILVER_GTFS_SQL + """
, totals AS (SELECT CAST(sum(stop_count) AS BIGINT) AS s, count(*) AS n FROM stops_per_route)
SELECT CASE WHEN n > 0 THEN CAST(sign(s) * ((200 * abs(s) + n) // (2 * n)) / 100.0 AS DECIMAL(20, 2)) END
           AS avg_stops_per_route,
       CAST(n AS BIGINT) AS routes_counted
FROM totals
"""

ROUTE_TRIP_COUNTS_SQL = SILVER_GTFS_SQL + """
SELECT route_id, route_short_name, route_long_name, CAST(trip_count AS BIGINT) AS trip_count
FROM route_trip_counts
ORDER BY trip_count DESC, route_id, route_short_name NULLS FIRST, route_long_name NULLS FIRST
"""

TOP_SCHEDULED_ROUTES_SQL = SILVER_GTFS_SQL + """
SELECT route_short_name, route_long_name, CAST(trip_count AS BIGINT) AS trip_count
FROM route_trip_counts
ORDER BY trip_count DESC, route_id, route_short_name NULLS FIRST, route_long_name NULLS FIRST
LIMIT 10
"""

STOPS_PER_TRIP_SQL = SILVER_GTFS_SQL + """
, lengths AS (SELECT route_id, trip_id, count(*) AS len FROM joined GROUP BY route_id, trip_id),
per_route AS (SELECT route_id, count(*) AS trips, CAST(sum(len) AS BIGINT) AS s, max(len) AS mx
              FROM lengths GROUP BY route_id)
SELECT route_id, CAST(trips AS BIGINT) AS trips,
       CAST(sign(s) * ((200 * abs(s) + trips) // (2 * trips)) / 100.0 AS DECIMAL(20, 2)) AS avg_stops_per_trip,
       CAST(mx AS BIGINT) AS max_stops_per_trip
FROM per_route
"""

BUSIEST_STOPS_SQL = SILVER_GTFS_SQL + """
, visits AS (SELECT stop_id, count(*) AS visits FROM stop_times WHERE stop_id IS NOT NULL GROUP BY stop_id),
reach AS (SELECT stop_id, count(DISTINCT route_id) AS routes FROM joined WHERE stop_id IS NOT NULL
          GROUP BY stop_id)
SELECT v.stop_id, CAST(v.visits AS BIGINT) AS visits, CAST(coalesce(r.routes, 0) AS BIGINT) AS routes
FROM visits v LEFT JOIN reach r ON r.stop_id = v.stop_id
ORDER BY v.visits DESC, v.stop_id
LIMIT 20
"""

TRIPS_BY_SERVICE_DIRECTION_SQL = SILVER_GTFS_SQL + """
SELECT r.route_id, t.service_id, t.direction_id, CAST(count(*) AS BIGINT) AS trips
FROM routes r JOIN trips t ON t.route_id = r.route_id
GROUP BY r.route_id, t.service_id, t.direction_id
"""

ROUTES_WITHOUT_STOP_TIMES_SQL = SILVER_GTFS_SQL + """
SELECT d.route_id,
       CAST((SELECT count(*) FROM trips t WHERE t.route_id = d.route_id) AS BIGINT) AS trips
FROM (SELECT DISTINCT route_id FROM routes WHERE route_id IS NOT NULL) d
WHERE d.route_id NOT IN (SELECT route_id FROM stops_per_route)
"""

ORPHAN_TRIPS_SQL = SILVER_GTFS_SQL + """
SELECT t.* FROM trips t
WHERE t.route_id IS NULL OR NOT EXISTS (SELECT 1 FROM routes r WHERE r.route_id = t.route_id)
"""

ORPHAN_STOP_TIMES_SQL = SILVER_GTFS_SQL + """
SELECT st.trip_id, CAST(count(*) AS BIGINT) AS stop_time_rows
FROM stop_times st
WHERE st.trip_id IS NULL OR NOT EXISTS (SELECT 1 FROM trips t WHERE t.trip_id = st.trip_id)
GROUP BY st.trip_id
"""

UNKNOWN_STOP_IDS_SQL = """
SELECT st.stop_id, CAST(count(*) AS BIGINT) AS stop_time_rows
FROM gtfs_stop_times st
WHERE st.stop_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM gtfs_stops s WHERE s.stop_id = st.stop_id)
GROUP BY st.stop_id
"""

REPEATED_GTFS_ROWS_SQL = """
WITH g AS (
    SELECT 'routes' AS table_name, n FROM (SELECT *, count(*) AS n FROM gtfs_routes GROUP BY ALL)
    UNION ALL
    SELECT 'trips', n FROM (SELECT *, count(*) AS n FROM gtfs_trips GROUP BY ALL)
    UNION ALL
    SELECT 'stops', n FROM (SELECT *, count(*) AS n FROM gtfs_stops GROUP BY ALL)
    UNION ALL
    SELECT 'stop_times', n FROM (SELECT *, count(*) AS n FROM gtfs_stop_times GROUP BY ALL))
SELECT table_name,
       CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_groups,
       CAST(sum(n - 1) AS BIGINT) AS extra_rows
FROM g GROUP BY table_name
"""

SHORT_NAME_COLLISIONS_SQL = SILVER_GTFS_SQL + """
, pairs AS (SELECT DISTINCT route_short_name, route_id FROM routes
            WHERE route_short_name IS NOT NULL AND route_id IS NOT NULL)
SELECT route_short_name, CAST(count(*) AS BIGINT) AS routes, list_sort(list(route_id)) AS route_ids
FROM pairs GROUP BY route_short_name HAVING count(*) >= 2
"""

STOP_EVENTS_BY_HOUR_SQL = """
WITH timed AS (
    SELECT CAST(split_part(arrival_time, ':', 1) AS INTEGER) AS service_hour, trip_id
    FROM gtfs_stop_times WHERE regexp_full_match(arrival_time, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}'))
SELECT service_hour, CAST(count(*) AS BIGINT) AS stop_events,
       CAST(count(DISTINCT trip_id) AS BIGINT) AS trips
FROM timed GROUP BY service_hour
"""
