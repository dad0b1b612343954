"""Stop coverage, headways and delay locations over small made-up rows."""

from __future__ import annotations

from decimal import Decimal

from farebox.operators.reconcile import delay_location_stops
from farebox.operators.schedule import approx_stops_per_route, route_stop_coverage, stop_headways


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_route_stop_coverage(spark):
    routes = spark.createDataFrame([("r1",), ("r1",), ("r2",), (None,)], "route_id string")
    trips = spark.createDataFrame([("r1", "a"), ("r1", "a"), ("r2", "b"), (None, "c")], "route_id string, trip_id string")
    times = spark.createDataFrame([("a", "s1"), ("a", "s2"), ("a", "S3"), ("a", "s1"), ("b", None), ("c", "s1")],
                                  "trip_id string, stop_id string")
    stops = spark.createDataFrame([("s1",), ("s1",), ("s3",), ("s2",), (None,)], "stop_id string")
    assert rows(route_stop_coverage(routes, trips, times, stops)) == [
        ("r1", 3, 2, Decimal("0.6667")), ("r2", 0, 0, None)]


def test_stop_headways(spark):
    trips = spark.createDataFrame([("r", "wk", None, t) for t in "abcda"] + [(None, "wk", 0, "a")],
                                  "route_id string, service_id string, direction_id int, trip_id string")
    times = spark.createDataFrame(
        [("a", "s", "8:00:00"), ("b", "s", "08:10:00"), ("c", "s", "24:00:01"), ("d", "s", "08:10:00"), ("d", "s", ""),
         ("a", "s", "09:60:00"), ("a", "t", "08:00:00"), ("b", None, "08:00:00"), (None, "s", "10:00:00")],
        "trip_id string, stop_id string, departure_time string")
    assert rows(stop_headways(trips, times)) == [("r", "wk", None, "s", 3, Decimal("28800.50"), 57001)]


def test_delay_location_stops(spark):
    delay = spark.createDataFrame([(" Quay\t NORTH ", 5), ("quay north", 7), ("quay north", None), (" ", 3), (None, 2), ("\u00c9T\u00c9", 1)],
                                  "location string, min_delay int")
    stops = spark.createDataFrame([("1", "Quay North"), ("2", "QUAY  north"), ("1", "Quay North"), (None, "\u00e9t\u00e9")],
                                  "stop_id string, stop_name string")
    assert rows(delay_location_stops(delay, stops)) == [
        ("quay north", "1", 2, 12), ("quay north", "2", 2, 12), ("\u00e9t\u00e9", None, 1, 1)]


def test_estimates_are_close_for_small_routes(spark):
    sizes = {f"r{n}": n for n in range(5, 41)}
    routes = spark.createDataFrame([(r,) for r in sizes], "route_id string")
    trips = spark.createDataFrame([(r, r) for r in sizes], "route_id string, trip_id string")
    times = spark.createDataFrame([(r, f"{r}-{i}") for r, n in sizes.items() for i in range(n)] * 2, "trip_id string, stop_id string")
    found = approx_stops_per_route(routes, trips, times).collect()
    assert len(found) == len(sizes) and all(abs(r.approx_stop_count - sizes[r.route_id]) <= 0.05 * sizes[r.route_id] for r in found)
