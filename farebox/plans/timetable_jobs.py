"""Jobs on the timetable and on what delays did to it; each takes ``(spark, folder)``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import disruptions, feed_repair, reconcile, timetable
from farebox.plans.delay_jobs import DELAY_SQL
from farebox.plans.inputs import bronze_gtfs, output_root, silver_delay, silver_routes, stored, timed_stop_times
from farebox.sources.gtfs_csv import read_gtfs_feed, write_gtfs_feed
from farebox.sources.tables import GTFS_TABLE_ORDER


def estimated_stop_times(spark: SparkSession, folder: str) -> DataFrame:
    """A usable time for every stop of every trip."""
    return timetable.estimated_stop_times(timed_stop_times(spark, folder))


def peak_trips_running(spark: SparkSession, folder: str) -> DataFrame:
    """The most trips on the road at once, per service, to size the fleet."""
    return timetable.peak_trips_running(bronze_gtfs(spark, folder, "trips"), bronze_gtfs(spark, folder, "stop_times"))


def earliest_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """How soon each stop can be reached from the central interchange on a weekday morning."""
    return timetable.earliest_arrivals(bronze_gtfs(spark, folder, "trips"), timed_stop_times(spark, folder), stored)


def disruption_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """How long service was disturbed, rather than how often it was logged."""
    # Blocks, reaches and episodes each read the records, so they are cleaned once and stored.
    placed = disruptions.placed_records(silver_delay(spark, folder)).select("route", "report_date", "time", "min_delay")
    return disruptions.disruption_episodes(stored(placed, "placed-delays"))


def delayed_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled trips that logged delays hit."""
    # The cross-reference and the sums both read the records, so they are cleaned once and stored.
    placed = disruptions.placed_records(silver_delay(spark, folder)).select("route", "report_date", "time", "min_delay")
    delay = stored(placed, "placed-delays")
    return disruptions.delayed_trips(delay, reconcile.route_xref(delay, silver_routes(spark, folder)), bronze_gtfs(spark, folder, "trips"),
                                     timetable.trip_spans(bronze_gtfs(spark, folder, "stop_times")), stored)


def incident_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Delay by cause over all years, under one set of labels."""
    return disruptions.incident_trend(silver_delay(spark, folder))


def repair_feed(feed: dict[str, DataFrame], target: str) -> DataFrame:
    """Write the repaired ``feed`` to the new folder ``target``, and report what each file lost.

    ``rows_written`` counts the rows that reading the new feed gives.
    """
    single = {t: stored(feed[t].distinct(), f"single-{t}") for t in GTFS_TABLE_ORDER}
    write_gtfs_feed(feed_repair.resolved(single), target)
    written = read_gtfs_feed(feed["routes"].sparkSession, target)
    counts = [tables[t].select(F.lit(t).alias("table_name"), F.lit(step).alias("step"))
              for step, tables in (("read", feed), ("single", single), ("written", written)) for t in GTFS_TABLE_ORDER]
    rows = reduce(DataFrame.unionAll, counts).groupBy("table_name").agg(
        *[F.count_if(F.col("step") == step).alias(step) for step in ("read", "single", "written")])
    present = rows.sparkSession.createDataFrame([(t,) for t in GTFS_TABLE_ORDER], "table_name string")
    return present.join(rows, "table_name", "left").na.fill(0).select(
        "table_name", F.col("read").alias("rows_read"), (F.col("read") - F.col("single")).alias("repeats"),
        (F.col("single") - F.col("written")).alias("dangling"), F.col("written").alias("rows_written"))


def feed_repair_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the schedule feed into a new one whose references all resolve."""
    return repair_feed({t: bronze_gtfs(spark, folder, t) for t in GTFS_TABLE_ORDER}, output_root(spark, "repaired-feed"))


# Reference SQL (DuckDB) over the raw tables registered as views under their
# names; a plain restatement of each job's result, used as a test.

CLOCK_SQL = """
WITH shaped AS (
    SELECT *, CASE WHEN regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') THEN string_split(arrival_time, ':') END AS a,
           CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') THEN string_split(departure_time, ':') END AS d
    FROM gtfs_stop_times WHERE trip_id IS NOT NULL),
seconds AS (
    SELECT *, a[1]::BIGINT * 3600 + a[2]::BIGINT * 60 + a[3]::BIGINT AS a1, d[1]::BIGINT * 3600 + d[2]::BIGINT * 60 + d[3]::BIGINT AS d1
    FROM shaped),
clock AS (
    SELECT trip_id, CAST(trim(stop_sequence, ' ') AS INTEGER) AS stop_sequence, stop_id, coalesce(a1, d1) AS arrives,
           coalesce(d1, a1) AS departs
    FROM seconds),
spans AS (
    SELECT trip_id, min(least(arrives, departs)) AS starts, max(greatest(arrives, departs)) AS ends
    FROM clock WHERE arrives IS NOT NULL GROUP BY trip_id)
"""

ESTIMATED_STOP_TIMES_SQL = CLOCK_SQL + """
, positions AS (
    SELECT trip_id, stop_sequence, min(arrives) AS arrives, max(departs) AS departs,
           row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS p
    FROM clock WHERE stop_sequence IS NOT NULL GROUP BY trip_id, stop_sequence),
around AS (
    SELECT x.trip_id, x.stop_sequence, x.p, max(y.p) FILTER (WHERE y.p < x.p) AS p0, min(y.p) FILTER (WHERE y.p > x.p) AS p1
    FROM positions x LEFT JOIN positions y ON y.trip_id = x.trip_id AND y.arrives IS NOT NULL
    WHERE x.arrives IS NULL GROUP BY ALL),
drawn AS (
    SELECT g.trip_id, g.stop_sequence,
           b.departs + CAST(floor(CAST((a.arrives - b.departs) * (g.p - g.p0) AS DOUBLE) / (g.p1 - g.p0)) AS BIGINT) AS t
    FROM around g LEFT JOIN positions b ON b.trip_id = g.trip_id AND b.p = g.p0
    LEFT JOIN positions a ON a.trip_id = g.trip_id AND a.p = g.p1)
SELECT DISTINCT c.trip_id, c.stop_sequence, c.stop_id, coalesce(p.arrives, w.t) AS arrival_seconds,
       coalesce(p.departs, w.t) AS departure_seconds, p.arrives IS NULL AS estimated
FROM clock c JOIN positions p USING (trip_id, stop_sequence) LEFT JOIN drawn w USING (trip_id, stop_sequence)
"""

PEAK_TRIPS_RUNNING_SQL = CLOCK_SQL + """
, runs AS (SELECT DISTINCT service_id, trip_id, starts, ends FROM gtfs_trips JOIN spans USING (trip_id)),
starts AS (SELECT DISTINCT service_id, starts AS second FROM runs),
running AS (
    SELECT s.service_id, s.second, count(*) AS n
    FROM starts s JOIN runs r ON r.service_id IS NOT DISTINCT FROM s.service_id AND s.second BETWEEN r.starts AND r.ends
    GROUP BY ALL),
peaks AS (SELECT * FROM running QUALIFY row_number() OVER (PARTITION BY service_id ORDER BY n DESC, second) = 1)
SELECT p.service_id, (SELECT count(*) FROM runs r WHERE r.service_id IS NOT DISTINCT FROM p.service_id) AS trips,
       n AS peak_trips, second AS peak_seconds
FROM peaks p
"""

PLACED_SQL = """
, placed AS (
    SELECT *, date_diff('second', TIME '00:00:00', CAST(CASE WHEN length(time) = 5 THEN time || ':00' ELSE time END AS TIME)) AS second
    FROM delay
    WHERE route IS NOT NULL AND report_date IS NOT NULL AND min_delay IS NOT NULL
      AND regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?'))
"""

DISRUPTION_EPISODES_SQL = DELAY_SQL + PLACED_SQL + """
, spans AS (
    SELECT route, report_date + to_seconds(second) AS s, report_date + to_seconds(second + 60 * min_delay) AS e, min_delay
    FROM placed WHERE min_delay > 0),
reached AS (
    SELECT *, max(e) OVER (PARTITION BY route ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM spans),
numbered AS (
    SELECT *, sum(CASE WHEN before >= s THEN 0 ELSE 1 END) OVER (PARTITION BY route ORDER BY s, e) AS episode
    FROM reached)
SELECT route, min(s) AS started_at, max(e) AS ended_at, count(*) AS delay_records, CAST(sum(min_delay) AS BIGINT) AS logged_minutes
FROM numbered GROUP BY route, episode
"""

DELAYED_TRIPS_SQL = DELAY_SQL + PLACED_SQL + CLOCK_SQL.replace("WITH shaped", ", shaped", 1) + """
, runs AS (
    SELECT DISTINCT x.delay_route AS route, t.service_id, t.trip_id, s.starts, s.ends
    FROM gtfs_trips t JOIN xref x ON x.gtfs_route_id = t.route_id JOIN spans s ON s.trip_id = t.trip_id),
moments AS (
    SELECT route, isodow(report_date) AS weekday, second, count(*) AS records, sum(min_delay) AS minutes FROM placed GROUP BY ALL),
days AS (
    SELECT m.*, k, CASE (weekday - k + 6) % 7 WHEN 5 THEN 'SA' WHEN 6 THEN 'SU' ELSE 'WK' END AS service_id
    FROM moments m, (SELECT unnest(range(5)) AS k)),
found AS (
    SELECT d.route, d.weekday, d.second, r.trip_id
    FROM days d JOIN runs r ON r.route = d.route AND r.service_id = d.service_id AND d.second + 86400 * k BETWEEN r.starts AND r.ends
    QUALIFY row_number() OVER (PARTITION BY d.route, d.weekday, d.second ORDER BY r.starts - 86400 * k DESC, r.trip_id) = 1)
SELECT f.trip_id, CAST(sum(records) AS BIGINT) AS delay_records, CAST(sum(minutes) AS BIGINT) AS total_delay_minutes
FROM moments m LEFT JOIN found f ON f.route = m.route AND f.weekday = m.weekday AND f.second = m.second
GROUP BY f.trip_id
"""

FEED_REPAIR_SQL = """
WITH routes AS (SELECT DISTINCT * FROM gtfs_routes), trips AS (SELECT DISTINCT * FROM gtfs_trips),
stops AS (SELECT DISTINCT * FROM gtfs_stops),
placed AS (SELECT DISTINCT * FROM gtfs_stop_times WHERE stop_id IN (SELECT stop_id FROM stops WHERE stop_id IS NOT NULL)),
kept AS (
    SELECT * FROM trips WHERE route_id IN (SELECT route_id FROM routes WHERE route_id IS NOT NULL)
    AND trip_id IN (SELECT trip_id FROM placed WHERE trip_id IS NOT NULL)),
counts AS (
    SELECT 'routes' AS table_name, (SELECT count(*) FROM gtfs_routes) AS r, (SELECT count(*) FROM routes) AS s,
           (SELECT count(*) FROM routes WHERE route_id IN (SELECT route_id FROM kept)) AS w
    UNION ALL SELECT 'trips', (SELECT count(*) FROM gtfs_trips), (SELECT count(*) FROM trips), (SELECT count(*) FROM kept)
    UNION ALL SELECT 'stops', (SELECT count(*) FROM gtfs_stops), (SELECT count(*) FROM stops), (SELECT count(*) FROM stops)
    UNION ALL SELECT 'stop_times', (SELECT count(*) FROM gtfs_stop_times), (SELECT count(*) FROM (SELECT DISTINCT * FROM gtfs_stop_times)),
           (SELECT count(*) FROM placed WHERE trip_id IN (SELECT trip_id FROM kept)))
SELECT table_name, r AS rows_read, r - s AS repeats, s - w AS dangling, w AS rows_written FROM counts
"""
