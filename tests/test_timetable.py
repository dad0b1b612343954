"""Times of stops and trips, journeys, disruptions and the repaired feed."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import golden
import pytest
from helpers import assert_same_rows, data_dir

from farebox.operators import disruptions, timetable
from farebox.plans import timetable_jobs as T
from farebox.plans.inputs import stored, timed_stop_times
from farebox.sources.tables import read_gtfs

CASES = {
    "estimated_stop_times": (T.estimated_stop_times, T.ESTIMATED_STOP_TIMES_SQL),
    "peak_trips_running": (T.peak_trips_running, T.PEAK_TRIPS_RUNNING_SQL),
    "disruption_episodes": (T.disruption_episodes, T.DISRUPTION_EPISODES_SQL),
    "delayed_trips": (T.delayed_trips, T.DELAYED_TRIPS_SQL),
    "feed_repair": (T.feed_repair_report, T.FEED_REPAIR_SQL),
}
STOP_TIMES = ("trip_id string, stop_sequence int, stop_id string, arrival_time string, departure_time string, "
              "pickup_type string, drop_off_type string")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir(folder)), sql, data_dir(folder))


def test_untimed_stops_between_times_that_run_backwards_round_down(spark):
    rows = [("a", 1, "x", "08:00:10", None, None, None), ("a", 4, "y", "", "8:61:00", None, None),
            ("a", 5, None, None, None, None, None), ("a", 9, "z", "08:00:00", "", None, None),
            ("a", 12, "w", None, None, None, None)]
    found = timetable.estimated_stop_times(spark.createDataFrame(rows, STOP_TIMES)).orderBy("stop_sequence").collect()
    assert [r.arrival_seconds for r in found] == [28810, 28806, 28803, 28800, None]
    assert [r.estimated for r in found] == [False, True, True, False, True]


def journeys(calls, start_stop, start):
    """Earliest arrival and fewest rides per stop, by trying every ride of every trip from every stop."""
    trips = defaultdict(list)
    for row in calls:
        trips[row[0]].append(row[1:])
    best, rides, moved = {start_stop: (start, 0)}, 0, True
    while moved:
        rides += 1
        known, moved = dict(best), False
        for rows in trips.values():
            for at, stop, _, departs, boards, _ in rows:
                if not boards or stop not in known or known[stop][0] > departs:
                    continue
                for later, other, arrives, _, _, leaves in rows:
                    if later > at and leaves and arrives >= departs and (other not in best or arrives < best[other][0]):
                        best[other], moved = (arrives, rides), True
    return best


def test_earliest_arrivals_equal_all_journeys_tried_one_by_one(spark):
    folder = data_dir("sf0.001")
    served = {r.trip_id for r in read_gtfs(spark, folder, "trips").where("service_id = 'WK'").collect()}
    raw = timed_stop_times(spark, folder)
    times = {(r.trip_id, r.stop_sequence): r for r in timetable.estimated_stop_times(raw).collect()}
    calls = []
    for r in raw.collect():
        at = times.get((r.trip_id, r.stop_sequence))
        if r.trip_id in served and r.stop_id is not None and at and at.arrival_seconds is not None:
            calls.append((r.trip_id, r.stop_sequence, r.stop_id, at.arrival_seconds, at.departure_seconds,
                          r.pickup_type != "1", r.drop_off_type != "1"))
    got = {r.stop_id: (r.arrival_seconds, r.rides) for r in T.earliest_arrivals(spark, folder).collect()}
    assert len(got) > 1
    assert got == journeys(calls, "1001", 28800)


def test_riders_change_trips_and_respect_closed_doors(spark):
    rows = [("a", 1, "1001", "08:00:00", None, None, None), ("a", 2, "p", "08:10:00", None, None, "1"),
            ("a", 3, "q", "08:20:00", None, None, None), ("b", 1, "q", "08:20:00", None, None, None),
            ("b", 2, "r", "08:30:00", None, None, None), ("c", 1, "q", "08:25:00", None, "1", None),
            ("c", 2, "s", "08:26:00", None, None, None), ("d", 1, "1001", "07:59:59", None, None, None),
            ("d", 2, "t", "08:05:00", None, None, None)]
    trips = spark.createDataFrame([(t, "WK") for t in "aabcd"], "trip_id string, service_id string")
    found = timetable.earliest_arrivals(trips, spark.createDataFrame(rows, STOP_TIMES), stored).collect()
    assert {(r.stop_id, r.arrival_seconds, r.rides) for r in found} == {
        ("1001", 28800, 0), ("q", 30000, 1), ("r", 30600, 2)}


def test_episodes_reach_over_blocks_of_the_timeline(spark):
    rows = [("7", "2024-03-01", "23:50", 20), ("7", "2024-03-02", "00:10", 2000), ("7", "2024-03-03", "00:00", 1),
            ("7", "2024-03-03", "09:30:00", 5), ("7", "2024-03-03", "09:36", 5), ("7", "2024-03-03", "25:00", 5),
            ("7", None, "09:36", 5), ("8", "2024-03-02", "00:00", 0)]
    delay = spark.createDataFrame(rows, "route string, report_date string, time string, min_delay int").selectExpr(
        "route", "CAST(report_date AS DATE) AS report_date", "time", "min_delay")
    for days in (1, 30):
        found = disruptions.disruption_episodes(delay, days).selectExpr(
            "CAST(ended_at AS LONG) - CAST(started_at AS LONG) AS lasted", "delay_records", "logged_minutes").collect()
        assert sorted(map(tuple, found)) == [(300, 1, 5), (121500, 4, 2026)]


def test_incident_codes_join_the_labels_of_earlier_years(spark):
    rows = [("Mechanical", 2024, 10), ("MECH", 2025, 20), ("Mechanical", 2025, 10), ("XYZ", 2025, 1), (None, 2025, 3), ("MECH", 2025, None)]
    found = disruptions.incident_trend(spark.createDataFrame(rows, "incident string, year int, min_delay int")).collect()
    assert {(r.incident, r.year, r.delay_records, float(r.avg_delay_minutes), r.change and float(r.change)) for r in found} == {
        ("Mechanical", 2024, 1, 10.0, None), ("Mechanical", 2025, 2, 15.0, 5.0), ("XYZ", 2025, 1, 1.0, None), (None, 2025, 1, 3.0, None)}


def test_episodes_clean_the_delay_lines_once(spark):
    files = T.disruption_episodes(spark, data_dir("sf0.001")).inputFiles()
    assert files and not any("delay_lines" in f for f in files)


def trip_on_the_road(runs, weekday, second):
    """The trip that set out last of those running at a second of a weekday, by trying each."""
    days = {"WK": range(5), "SA": [5], "SU": [6]}
    found = [(-(starts - 86400 * later), trip) for service, trip, starts, ends in runs for later in range(5)
             if (weekday - later) % 7 in days.get(service, ()) and starts <= second + 86400 * later <= ends]
    return min(found)[1] if found else None


def delayed(spark, runs, moments):
    """``delayed_trips`` of route 7 with the given runs, for one record at each weekday and second."""
    trips = spark.createDataFrame([("r", service, trip) for service, trip, _, _ in runs], "route_id string, service_id string, trip_id string")
    spans = spark.createDataFrame([run[1:] for run in runs], "trip_id string, starts long, ends long")
    xref = spark.createDataFrame([("7", "r", True)], "delay_route string, gtfs_route_id string, matched boolean")
    # 1 January 2024 was a Monday.
    rows = [("7", f"2024-01-{1 + day:02}", f"{s // 3600:02}:{s // 60 % 60:02}:{s % 60:02}", 2) for day, s in moments]
    delay = spark.createDataFrame(rows, "route string, report_date string, time string, min_delay int").selectExpr(
        "route", "CAST(report_date AS DATE) AS report_date", "time", "min_delay")
    return disruptions.delayed_trips(delay, xref, trips, spans, stored)


def test_delays_go_to_the_trip_that_set_out_last_on_any_day(spark):
    # Made up for the test: long and short trips, equal starts, and trips that run past one or more midnights.
    chance = random.Random(5)
    runs = [(service, f"{service}{n}", start, start + chance.choice([0, 59, 1800, 7000]))
            for n in range(9) for service in ("WK", "SA", "SU", "HOL") for start in [chance.randrange(0, 100_000, 600)]]
    runs += [("WK", "b", 3600, 3700), ("WK", "a", 3600, 3650), ("SU", "c", 86_000, 86_399), ("SA", "d", 0, 200_000), ("WK", "e", 80_000, 90_000)]
    edges = {(s + step) % 86400 for _, _, starts, ends in runs for s, step in ((starts, -1), (starts, 0), (ends, 0), (ends, 1))}
    moments = [(day, second) for day in range(7) for second in sorted({0, 86_399, *edges})]
    want = Counter(trip_on_the_road(runs, *moment) for moment in moments)
    got = {r.trip_id: (r.delay_records, r.total_delay_minutes) for r in delayed(spark, runs, moments).collect()}
    assert None in want and got == {trip: (n, 2 * n) for trip, n in want.items()}


def test_finding_delayed_trips_never_multiplies_the_records(spark):
    plan = delayed(spark, [("WK", "a", 0, 9000)], [(0, 60)])._jdf.queryExecution().optimizedPlan().toString().split("\n")
    below = [after for line, after in zip(plan, plan[1:]) if "Generate explode" in line]
    assert below and not any("records" in line for line in below)
