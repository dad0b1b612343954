"""The hand-made feed end to end: cleaning, joins, aggregates and reconciliation."""

from __future__ import annotations

from decimal import Decimal

import golden
import pytest

from farebox.operators import delays, reconcile, schedule, silver
from farebox.operators.delay_headers import conform_lines
from farebox.operators.lineage import stamp_lineage


@pytest.fixture(scope="module")
def feed(spark):
    return (silver.clean_routes(golden.routes(spark)), silver.clean_trips(golden.trips(spark)),
            silver.clean_stop_times(golden.stop_times(spark)))


@pytest.fixture(scope="module")
def delay(spark):
    bronze = stamp_lineage(conform_lines(golden.lines_df(spark)), golden.chosen_df(spark))
    return silver.clean_delay(bronze)


def test_stops_per_route(feed):
    rows = {r.route_id: r.stop_count for r in schedule.stops_per_route(*feed).collect()}
    assert rows == {"r1": 4, "r2": 3, "r3": 0}


def test_avg_stops_per_route(feed):
    row = schedule.avg_stops_per_route(schedule.stops_per_route(*feed)).collect()[0]
    assert (row.avg_stops_per_route, row.routes_counted) == (Decimal("2.33"), 3)


def test_route_trip_counts_in_rank_order(feed):
    rows = [tuple(r) for r in schedule.route_trip_counts(feed[0], feed[1]).collect()]
    assert rows == [("r1", "7", "Harbour", 3), ("r2", "12", 'Mill, "Old" Rd', 2),
                    ("r3", "12", "Mill Night", 1), ("r4", None, None, 1)]


def test_clean_trips_directions(feed):
    rows = {r.trip_id: r.direction_id for r in feed[1].collect()}
    assert rows["t3"] is None and rows["t5"] is None and rows["t2"] == 1


def test_avg_delay(delay):
    row = delays.avg_delay(delay).collect()[0]
    assert (row.avg_delay_minutes, row.delay_records) == (Decimal("11.43"), 7)


def test_avg_delay_by_route(delay):
    rows = [tuple(r) for r in delays.avg_delay_by_route(delay).collect()]
    assert rows == [("12", Decimal("17.50"), 2), ("7", Decimal("5.67"), 3),
                    ("007", Decimal("-2.00"), 1)]


def test_route_xref(spark, feed, delay):
    rows = sorted((r.delay_route, r.gtfs_route_id, r.matched)
                  for r in reconcile.route_xref(delay, feed[0]).collect())
    assert rows == [("007", None, False), ("12", "r2", True), ("12", "r3", True),
                    ("7", "r1", True), ("99", None, False)]


def test_least_reliable_routes(delay):
    by_route = delays.avg_delay_by_route(delay)
    assert delays.least_reliable_routes(by_route).count() == 0
    rows = [r.route for r in delays.least_reliable_routes(by_route, min_records=2).collect()]
    assert rows == ["12", "7"]


def test_delay_rows_per_year(delay):
    rows = {r.year: r["count"] for r in delay.groupBy("year").count().collect()}
    assert rows == {2019: 3, 2024: 3, 2025: 2}


def test_silver_delay_values(delay):
    rows = {(r.year, r.vehicle): r for r in delay.collect()}
    quay = rows[(2019, 1001)]
    assert quay.location == "Quay" and quay.min_delay == 10
    shuttle = [r for r in delay.collect() if r.year == 2024 and r.min_delay == 30][0]
    assert shuttle.route is None and shuttle.location is None and shuttle.vehicle is None
    assert rows[(2025, 3001)].route == "7" and str(rows[(2025, 3001)].report_date) == "2025-01-01"
