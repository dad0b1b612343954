"""Delay jobs over the landed delay lines of a folder; each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import delay_headers, delays, quality, reconcile, schedule
from farebox.plans.inputs import (
    bronze_delay,
    bronze_gtfs,
    fresh_lakehouse,
    silver_delay,
    silver_routes,
    silver_trips,
)
from farebox.sources.tables import read_delay_lines


def delay_header_map(spark: SparkSession, folder: str) -> DataFrame:
    return delay_headers.header_map(read_delay_lines(spark, folder))


def delay_conformed(spark: SparkSession, folder: str) -> DataFrame:
    return delay_headers.conform_lines(read_delay_lines(spark, folder))


def header_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    return delay_headers.header_drift_report(read_delay_lines(spark, folder))


def ragged_delay_lines(spark: SparkSession, folder: str) -> DataFrame:
    return delay_headers.ragged_delay_lines(read_delay_lines(spark, folder))


def repeated_delay_records(spark: SparkSession, folder: str) -> DataFrame:
    return delay_headers.repeated_delay_records(
        delay_headers.conform_lines(read_delay_lines(spark, folder)))


def delay_location_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Delay by location and the stops of that name, to find where most delay arises."""
    return reconcile.delay_location_stops(silver_delay(spark, folder), bronze_gtfs(spark, folder, "stops"))


def delay_lineage(spark: SparkSession, folder: str) -> DataFrame:
    return bronze_delay(spark, folder)


def clean_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver delay (replacing the old table) and read it back."""
    lake = fresh_lakehouse(spark, "clean-delay")
    lake.write("silver", "delay", silver_delay(spark, folder))
    return lake.table("silver", "delay")


def avg_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Q3 overall, written to gold and read back."""
    lake = fresh_lakehouse(spark, "avg-delay")
    lake.write("gold", "avg_delay", delays.avg_delay(silver_delay(spark, folder)))
    return lake.table("gold", "avg_delay")


def avg_delay_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Q3 per route, written to gold and read back in rank order."""
    lake = fresh_lakehouse(spark, "avg-delay-route")
    lake.write("gold", "avg_delay_by_route", delays.avg_delay_by_route(silver_delay(spark, folder)))
    return lake.table("gold", "avg_delay_by_route").orderBy(F.desc("avg_delay_minutes"), "route")


def least_reliable_routes(spark: SparkSession, folder: str, min_records: int = 100) -> DataFrame:
    return delays.least_reliable_routes(delays.avg_delay_by_route(silver_delay(spark, folder)),
                                        min_records)


def avg_delay_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return delays.avg_delay_by_year(silver_delay(spark, folder))


def avg_delay_by_route_year(spark: SparkSession, folder: str) -> DataFrame:
    return delays.avg_delay_by_route_year(silver_delay(spark, folder))


def least_reliable_routes_by_year(spark: SparkSession, folder: str, min_records: int = 50,
                                  k: int = 3) -> DataFrame:
    """Each year's least reliable routes, to see whether the worst routes change."""
    return delays.least_reliable_routes_by_year(
        delays.avg_delay_by_route_year(silver_delay(spark, folder)), min_records, k)


def avg_delay_by_incident(spark: SparkSession, folder: str) -> DataFrame:
    return delays.avg_delay_by_incident(silver_delay(spark, folder))


def avg_delay_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return delays.avg_delay_by_weekday(silver_delay(spark, folder))


def avg_delay_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return delays.avg_delay_by_month(silver_delay(spark, folder))


def worst_delay_days(spark: SparkSession, folder: str) -> DataFrame:
    return delays.worst_delay_days(silver_delay(spark, folder))


def delay_quantiles_by_route(spark: SparkSession, folder: str) -> DataFrame:
    return delays.delay_quantiles_by_route(silver_delay(spark, folder))


def approx_delay_routes_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return delays.approx_delay_routes_by_year(silver_delay(spark, folder))


def late_delay_records(spark: SparkSession, folder: str) -> DataFrame:
    return delays.late_delay_records(silver_delay(spark, folder))


def delay_routes(spark: SparkSession, folder: str) -> DataFrame:
    return delays.delay_routes(silver_delay(spark, folder))


def route_xref(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver routes and delay, then the cross-reference after them."""
    lake = fresh_lakehouse(spark, "route-xref")
    lake.write("silver", "routes", silver_routes(spark, folder))
    lake.write("silver", "delay", silver_delay(spark, folder))
    lake.write("silver", "route_xref",
               reconcile.route_xref(lake.table("silver", "delay"), lake.table("silver", "routes")))
    return lake.table("silver", "route_xref")


def _xref(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.route_xref(silver_delay(spark, folder), silver_routes(spark, folder))


def route_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.route_match_rate(_xref(spark, folder))


def unmatched_delay_routes(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.unmatched_delay_routes(silver_delay(spark, folder), silver_routes(spark, folder))


def delay_by_gtfs_route(spark: SparkSession, folder: str) -> DataFrame:
    by_route = reconcile.delay_by_gtfs_route(silver_delay(spark, folder),
                                             routes=silver_routes(spark, folder))
    return by_route.select("gtfs_route_id", "gtfs_route_name", "avg_delay_minutes", "delay_records")


def delay_minutes_per_trip(spark: SparkSession, folder: str) -> DataFrame:
    by_route = reconcile.delay_by_gtfs_route(silver_delay(spark, folder),
                                             routes=silver_routes(spark, folder))
    counts = schedule.route_trip_counts(silver_routes(spark, folder), silver_trips(spark, folder))
    return reconcile.delay_minutes_per_trip(by_route, counts)


def silver_cast_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.silver_cast_violations(
        bronze_gtfs(spark, folder, "routes"), bronze_gtfs(spark, folder, "trips"),
        bronze_gtfs(spark, folder, "stop_times"), bronze_delay(spark, folder))


# Reference SQL (DuckDB) over the raw tables registered as views under their
# names; a plain restatement of each job's result, used as a test.

DELAY_SQL = """
WITH aliases(norm, col) AS (VALUES
    ('date', 'report_date'), ('report date', 'report_date'), ('route', 'route'), ('line', 'route'),
    ('time', 'time'), ('day', 'day'), ('location', 'location'), ('station', 'location'),
    ('incident', 'incident'), ('code', 'incident'), ('delay', 'min_delay'),
    ('min delay', 'min_delay'), ('gap', 'min_gap'), ('min gap', 'min_gap'),
    ('direction', 'direction'), ('bound', 'direction'), ('vehicle', 'vehicle')),
heads AS (
    SELECT file_id, min(line_no) AS header_line, arg_min(cells, line_no) AS header
    FROM delay_lines GROUP BY file_id),
head_cells AS (
    SELECT file_id, header_line, unnest(header) AS cell, unnest(range(len(header))) AS pos
    FROM heads),
named AS (
    SELECT h.file_id, h.cell, h.pos, a.col
    FROM head_cells h
    LEFT JOIN aliases a ON a.norm = lower(regexp_replace(
        regexp_replace(coalesce(h.cell, ''), '^' || chr(65279), ''), '^\\s+|\\s+$', '', 'g'))),
header_map AS (
    SELECT file_id, col AS column_name, CAST(max(pos) AS INTEGER) AS position
    FROM named WHERE col IS NOT NULL GROUP BY file_id, col),
positions AS (
    SELECT h.file_id, h.header_line,
           max(CASE WHEN m.column_name = 'report_date' THEN m.position END) AS p_report_date,
           max(CASE WHEN m.column_name = 'route' THEN m.position END) AS p_route,
           max(CASE WHEN m.column_name = 'time' THEN m.position END) AS p_time,
           max(CASE WHEN m.column_name = 'day' THEN m.position END) AS p_day,
           max(CASE WHEN m.column_name = 'location' THEN m.position END) AS p_location,
           max(CASE WHEN m.column_name = 'incident' THEN m.position END) AS p_incident,
           max(CASE WHEN m.column_name = 'min_delay' THEN m.position END) AS p_min_delay,
           max(CASE WHEN m.column_name = 'min_gap' THEN m.position END) AS p_min_gap,
           max(CASE WHEN m.column_name = 'direction' THEN m.position END) AS p_direction,
           max(CASE WHEN m.column_name = 'vehicle' THEN m.position END) AS p_vehicle
    FROM heads h LEFT JOIN header_map m ON m.file_id = h.file_id
    GROUP BY h.file_id, h.header_line),
conformed AS (
    SELECT l.file_id, l.line_no,
           nullif(l.cells[p.p_report_date + 1], '') AS report_date,
           nullif(l.cells[p.p_route + 1], '') AS route,
           nullif(l.cells[p.p_time + 1], '') AS time,
           nullif(l.cells[p.p_day + 1], '') AS day,
           nullif(l.cells[p.p_location + 1], '') AS location,
           nullif(l.cells[p.p_incident + 1], '') AS incident,
           nullif(l.cells[p.p_min_delay + 1], '') AS min_delay,
           nullif(l.cells[p.p_min_gap + 1], '') AS min_gap,
           nullif(l.cells[p.p_direction + 1], '') AS direction,
           nullif(l.cells[p.p_vehicle + 1], '') AS vehicle
    FROM delay_lines l JOIN positions p ON p.file_id = l.file_id AND l.line_no <> p.header_line),
resources AS (
    SELECT package_name, CAST(pos AS INTEGER) AS position, r.id AS resource_id, r.name AS name,
           r.format AS format, r.url AS url, r.last_modified AS last_modified
    FROM (SELECT package_name, unnest(resources) AS r, unnest(range(len(resources))) AS pos
          FROM catalog_packages)),
dated AS (
    SELECT *, CASE WHEN regexp_full_match(name, 'metro-bus-delay-log-[0-9]{4}', 'i')
                        THEN CAST(right(name, 4) AS INTEGER)
                   WHEN name = 'metro-bus-delay-log-ytd' THEN 2025 END AS year
    FROM resources WHERE package_name = 'metro-bus-delay-log'),
picked AS (
    SELECT * FROM dated WHERE year BETWEEN 2014 AND 2025
    QUALIFY row_number() OVER (PARTITION BY year ORDER BY position DESC) = 1),
chosen AS (
    SELECT f.file_id, p.year AS _year, p.name AS _source_file, p.last_modified AS _resource_last_modified
    FROM delay_files f JOIN picked p ON p.resource_id = f.resource_id),
bronze AS (
    SELECT c.*, ch._year, ch._source_file, ch._resource_last_modified
    FROM conformed c JOIN chosen ch ON ch.file_id = c.file_id),
delay AS (
    SELECT CAST(substr(report_date, 1, 10) AS DATE) AS report_date,
           nullif(regexp_extract(trim(route, ' '), '^[0-9]+', 0), '') AS route,
           time, day,
           nullif(trim(location, ' '), '') AS location,
           nullif(trim(incident, ' '), '') AS incident,
           CAST(trim(min_delay, ' ') AS INTEGER) AS min_delay,
           CAST(trim(min_gap, ' ') AS INTEGER) AS min_gap,
           nullif(trim(direction, ' '), '') AS direction,
           CAST(trim(vehicle, ' ') AS INTEGER) AS vehicle,
           CAST(_year AS INTEGER) AS year
    FROM bronze),
routes AS (
    SELECT route_id, nullif(trim(route_short_name, ' '), '') AS route_short_name,
           nullif(trim(route_long_name, ' '), '') AS route_long_name
    FROM gtfs_routes),
xref AS (
    SELECT d.route AS delay_route, r.route_id AS gtfs_route_id, r.route_long_name AS gtfs_route_name,
           r.route_id IS NOT NULL AS matched
    FROM (SELECT DISTINCT route FROM delay WHERE route IS NOT NULL) d
    LEFT JOIN routes r ON r.route_short_name = d.route)
"""


def _rounded(s: str, n: str, places: int = 2, precision: int = 20) -> str:
    scale = 10 ** places
    return (f"CASE WHEN {n} > 0 THEN CAST(sign({s}) * (({2 * scale} * abs({s}) + {n}) // (2 * {n}))"
            f" / {scale}.0 AS DECIMAL({precision}, {places})) END")


DELAY_HEADER_MAP_SQL = DELAY_SQL + "SELECT * FROM header_map"
DELAY_CONFORMED_SQL = DELAY_SQL + "SELECT * FROM conformed"
CLEAN_DELAY_SQL = DELAY_SQL + "SELECT * FROM delay"

RAGGED_DELAY_LINES_SQL = DELAY_SQL + """
SELECT h.file_id, CAST(len(h.header) AS INTEGER) AS header_width,
       CAST(count(l.file_id) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE len(l.cells) = 0) AS BIGINT) AS blank,
       CAST(count(*) FILTER (WHERE len(l.cells) BETWEEN 1 AND len(h.header) - 1) AS BIGINT) AS short,
       CAST(count(*) FILTER (WHERE len(l.cells) > len(h.header)) AS BIGINT) AS long
FROM heads h LEFT JOIN delay_lines l ON l.file_id = h.file_id AND l.line_no <> h.header_line
GROUP BY h.file_id, h.header
"""

HEADER_DRIFT_REPORT_SQL = DELAY_SQL + """
, canon(col) AS (VALUES ('report_date'), ('route'), ('time'), ('day'), ('location'), ('incident'),
                        ('min_delay'), ('min_gap'), ('direction'), ('vehicle')),
counts AS (SELECT h.file_id, c.col, (SELECT count(*) FROM named n WHERE n.file_id = h.file_id
                                     AND n.col = c.col) AS k
           FROM heads h CROSS JOIN canon c)
SELECT h.file_id, h.header,
       coalesce((SELECT list_sort(list(col)) FROM counts c WHERE c.file_id = h.file_id AND k = 0),
                []) AS missing,
       coalesce((SELECT list_sort(list(col)) FROM counts c WHERE c.file_id = h.file_id AND k >= 2),
                []) AS doubled,
       coalesce((SELECT list_sort(list(cell)) FROM named n WHERE n.file_id = h.file_id
                 AND n.col IS NULL), []) AS unknown
FROM heads h
"""

REPEATED_DELAY_RECORDS_SQL = DELAY_SQL + """
SELECT file_id, min(line_no) AS first_line, CAST(count(*) AS BIGINT) AS copies
FROM conformed
GROUP BY file_id, report_date, route, time, day, location, incident, min_delay, min_gap, direction, vehicle
HAVING count(*) > 1
"""

AVG_DELAY_SQL = DELAY_SQL + f"""
, t AS (SELECT CAST(sum(min_delay) AS BIGINT) AS s, count(*) AS n FROM delay WHERE min_delay IS NOT NULL)
SELECT {_rounded('s', 'n')} AS avg_delay_minutes, CAST(n AS BIGINT) AS delay_records FROM t
"""

AVG_DELAY_BY_ROUTE_SQL = DELAY_SQL + f"""
, t AS (SELECT route, CAST(sum(min_delay) AS BIGINT) AS s, count(*) AS n FROM delay
        WHERE min_delay IS NOT NULL AND route IS NOT NULL GROUP BY route)
SELECT route, {_rounded('s', 'n')} AS avg_delay_minutes, CAST(n AS BIGINT) AS delay_records
FROM t ORDER BY avg_delay_minutes DESC, route
"""

LEAST_RELIABLE_ROUTES_SQL = AVG_DELAY_BY_ROUTE_SQL.replace(
    "FROM t ORDER BY", "FROM t WHERE n >= 100 ORDER BY") + " LIMIT 10"

AVG_DELAY_BY_YEAR_SQL = DELAY_SQL + f"""
, t AS (SELECT year, CAST(sum(min_delay) AS BIGINT) AS s, count(*) AS n FROM delay
        WHERE min_delay IS NOT NULL GROUP BY year)
SELECT year, {_rounded('s', 'n')} AS avg_delay_minutes, CAST(n AS BIGINT) AS delay_records,
       s AS total_delay_minutes FROM t
"""

AVG_DELAY_BY_ROUTE_YEAR_SQL = DELAY_SQL + f"""
, t AS (SELECT route, year, CAST(sum(min_delay) AS BIGINT) AS s, count(*) AS n FROM delay
        WHERE min_delay IS NOT NULL AND route IS NOT NULL GROUP BY route, year)
SELECT route, year, {_rounded('s', 'n')} AS avg_delay_minutes, CAST(n AS BIGINT) AS delay_records FROM t
"""

AVG_DELAY_BY_INCIDENT_SQL = DELAY_SQL + f"""
, t AS (SELECT incident, CAST(sum(min_delay) AS BIGINT) AS s, count(*) AS n FROM delay
        WHERE min_delay IS NOT NULL GROUP BY incident)
SELECT incident, {_rounded('s', 'n')} AS avg_delay_minutes, CAST(n AS BIGINT) AS delay_records,
       s AS total_delay_minutes FROM t
"""

AVG_DELAY_BY_WEEKDAY_SQL = DELAY_SQL + f"""
, t AS (SELECT CAST(isodow(report_date) AS INTEGER) AS weekday, CAST(sum(min_delay) AS BIGINT) AS s,
               count(*) AS n
        FROM delay WHERE min_delay IS NOT NULL AND report_date IS NOT NULL GROUP BY 1)
SELECT weekday, {_rounded('s', 'n')} AS avg_delay_minutes, CAST(n AS BIGINT) AS delay_records FROM t
"""

AVG_DELAY_BY_MONTH_SQL = DELAY_SQL + f"""
, t AS (SELECT CAST(date_trunc('month', report_date) AS DATE) AS month,
               CAST(sum(min_delay) AS BIGINT) AS s, count(*) AS n
        FROM delay WHERE min_delay IS NOT NULL AND report_date IS NOT NULL GROUP BY 1)
SELECT month, {_rounded('s', 'n')} AS avg_delay_minutes, CAST(n AS BIGINT) AS delay_records,
       s AS total_delay_minutes FROM t
"""

WORST_DELAY_DAYS_SQL = DELAY_SQL + """
SELECT report_date, CAST(sum(min_delay) AS BIGINT) AS total_delay_minutes,
       CAST(count(*) AS BIGINT) AS delay_records
FROM delay WHERE min_delay IS NOT NULL AND report_date IS NOT NULL
GROUP BY report_date ORDER BY total_delay_minutes DESC, report_date LIMIT 10
"""

LATE_DELAY_RECORDS_SQL = DELAY_SQL + """
SELECT year, CAST(year(report_date) AS INTEGER) AS report_year, CAST(count(*) AS BIGINT) AS records,
       min(report_date) AS first_date, max(report_date) AS last_date
FROM delay WHERE report_date IS NOT NULL AND year(report_date) <> year
GROUP BY 1, 2
"""

DELAY_ROUTES_SQL = DELAY_SQL + "SELECT DISTINCT route FROM delay WHERE route IS NOT NULL"
ROUTE_XREF_SQL = DELAY_SQL + "SELECT * FROM xref"

ROUTE_MATCH_RATE_SQL = DELAY_SQL + f"""
, per AS (SELECT delay_route, max(CAST(matched AS INTEGER)) AS m FROM xref GROUP BY delay_route),
t AS (SELECT count(*) AS n, CAST(coalesce(sum(m), 0) AS BIGINT) AS k FROM per)
SELECT CAST(n AS BIGINT) AS delay_routes, k AS matched_routes, {_rounded('k', 'n', 4, 10)} AS match_rate
FROM t
"""

UNMATCHED_DELAY_ROUTES_SQL = DELAY_SQL + """
SELECT route, CAST(count(*) AS BIGINT) AS records, CAST(coalesce(sum(min_delay), 0) AS BIGINT) AS delay_minutes,
       min(report_date) AS first_date, max(report_date) AS last_date
FROM delay
WHERE route IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM routes r WHERE r.route_short_name = delay.route)
GROUP BY route
"""

DELAY_BY_GTFS_ROUTE_SQL = DELAY_SQL + f"""
, j AS (SELECT x.gtfs_route_id, x.gtfs_route_name, d.min_delay
        FROM delay d JOIN xref x ON x.delay_route = d.route AND x.matched
        WHERE d.min_delay IS NOT NULL AND d.route IS NOT NULL),
t AS (SELECT gtfs_route_id, max(gtfs_route_name) AS gtfs_route_name,
             CAST(sum(min_delay) AS BIGINT) AS s, count(*) AS n FROM j GROUP BY gtfs_route_id)
SELECT gtfs_route_id, gtfs_route_name, {_rounded('s', 'n')} AS avg_delay_minutes,
       CAST(n AS BIGINT) AS delay_records FROM t
"""

DELAY_MINUTES_PER_TRIP_SQL = DELAY_SQL + f"""
, j AS (SELECT x.gtfs_route_id AS route_id, d.min_delay
        FROM delay d JOIN xref x ON x.delay_route = d.route AND x.matched
        WHERE d.min_delay IS NOT NULL AND d.route IS NOT NULL),
minutes AS (SELECT route_id, CAST(sum(min_delay) AS BIGINT) AS total FROM j GROUP BY route_id),
trips AS (SELECT r.route_id, count(*) AS trip_count
          FROM routes r JOIN gtfs_trips t ON t.route_id = r.route_id GROUP BY r.route_id)
SELECT m.route_id, m.total AS total_delay_minutes, CAST(t.trip_count AS BIGINT) AS trip_count,
       {_rounded('m.total', 't.trip_count')} AS minutes_per_trip
FROM minutes m JOIN trips t ON t.route_id = m.route_id
"""

_INT_OK = ("({v} IS NULL OR (regexp_full_match({v}, ' *[+-]?[0-9]+ *') "
           "AND TRY_CAST(trim({v}, ' ') AS INTEGER) IS NOT NULL))")
_DATE_OK = ("({v} IS NULL OR (regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
            "([ T][0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]{{1,9}})?)?)?') "
            "AND TRY_CAST(substr({v}, 1, 10) AS DATE) IS NOT NULL))")


def _violations_sql(table: str, column: str, source: str, value: str, ok: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, {value} AS raw_value, "
            f"CAST(count(*) AS BIGINT) AS occurrences FROM {source} "
            f"WHERE NOT {ok.format(v=value)} GROUP BY {value}")


SILVER_CAST_VIOLATIONS_SQL = DELAY_SQL + "\n UNION ALL ".join([
    _violations_sql("routes", "route_type", "gtfs_routes", "route_type", _INT_OK),
    _violations_sql("trips", "direction_id", "gtfs_trips", "nullif(direction_id, '')", _INT_OK),
    _violations_sql("stop_times", "stop_sequence", "gtfs_stop_times", "stop_sequence", _INT_OK),
    _violations_sql("delay", "report_date", "bronze", "report_date", _DATE_OK),
    _violations_sql("delay", "min_delay", "bronze", "min_delay", _INT_OK),
    _violations_sql("delay", "min_gap", "bronze", "min_gap", _INT_OK),
    _violations_sql("delay", "vehicle", "bronze", "vehicle", _INT_OK),
])

# Bronze rows of delay_lineage without the load time, whose value is open.
DELAY_LINEAGE_SQL = DELAY_SQL + """
SELECT report_date, route, time, day, location, incident, min_delay, min_gap, direction, vehicle,
       CAST(_year AS INTEGER) AS _year, _source_file, _resource_last_modified FROM bronze
"""

LEAST_RELIABLE_ROUTES_BY_YEAR_SQL = DELAY_SQL + f"""
, t AS (SELECT route, year, CAST(sum(min_delay) AS BIGINT) AS s, count(*) AS n FROM delay
        WHERE min_delay IS NOT NULL AND route IS NOT NULL GROUP BY route, year),
m AS (SELECT route, year, {_rounded('s', 'n')} AS avg_delay_minutes, CAST(n AS BIGINT) AS delay_records
      FROM t WHERE n >= 50),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY avg_delay_minutes DESC, route) AS rank
      FROM m)
SELECT year, CAST(rank AS INTEGER) AS rank, route, avg_delay_minutes, delay_records FROM r WHERE rank <= 3
"""
