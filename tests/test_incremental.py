"""Bringing silver and gold up to date, setting bad rows aside, and comparing feeds.

Rows are made up for the tests.
"""

from __future__ import annotations

import uuid
from decimal import Decimal

import golden
import pytest
from test_lakehouse import bronze_rows

from farebox.operators.schedule import schedule_updates_by_route
from farebox.plans import stages
from farebox.plans.lakehouse import LAYERS, Lakehouse


@pytest.fixture()
def lake(spark, tmp_path):
    lh = Lakehouse(spark, str(tmp_path / "lake"), prefix=f"i{uuid.uuid4().hex[:8]}_", trip_buckets=2)
    stages.gtfs_snapshot_load(lh, feed(spark))
    stages.delay_year_replace(lh, bronze_rows(spark), [2019, 2024, 2025])
    return lh


def feed(spark):
    return {"routes": golden.routes(spark), "trips": golden.trips(spark), "stops": golden.stops(spark),
            "stop_times": golden.stop_times(spark)}


def contents(lake):
    return {(layer, t): sorted(map(repr, lake.table(layer, t).drop("_ingested_at").collect()))
            for layer in LAYERS for t in lake.tables(layer)}


def versions(lake):
    return {name: entry["changed"] for name, entry in lake.version()["tables"].items()}


def test_swapped_feeds_swap_added_and_removed(spark):
    older = feed(spark)
    newer = {"trips": older["trips"].where("trip_id NOT IN ('t1', 't4')").union(older["trips"].limit(3)).where("trip_id <> 't1'"),
             "stop_times": older["stop_times"].where("stop_id IS NOT NULL").union(older["stop_times"].limit(2))}
    found = [tuple(r) for r in schedule_updates_by_route(older, newer).collect()]
    assert found == [("r1", 0, 1, 0, 1), ("r2", 0, 1, 0, 1), ("r3", 0, 0, 1, 1)]
    swapped = [tuple(r) for r in schedule_updates_by_route(newer, older).collect()]
    assert swapped == [(r, removed, added, changed, n) for r, added, removed, changed, n in found]
    assert schedule_updates_by_route(older, dict(older)).count() == 0
