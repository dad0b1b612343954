"""Plan checks: silver and gold stay in the JVM, joins are equi-joins, scans are pruned."""

from __future__ import annotations

import pytest
from helpers import data_dir

from farebox.plans import delay_jobs, schedule_jobs
from farebox.plans.inputs import silver_delay, silver_routes, silver_stop_times, silver_trips
from farebox.operators import delays, schedule

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_silver_and_gold_plans_have_no_python_and_no_cartesian(spark, folder):
    plans = [
        schedule.stops_per_route(silver_routes(spark, folder), silver_trips(spark, folder),
                                 silver_stop_times(spark, folder)),
        schedule.route_trip_counts(silver_routes(spark, folder), silver_trips(spark, folder)),
        delays.avg_delay_by_route(silver_delay(spark, folder)),
        delay_jobs.delay_by_gtfs_route(spark, folder),
        schedule_jobs.busiest_stops(spark, folder),
    ]
    for df in plans:
        text = plan_of(df)
        assert not any(node in text for node in PYTHON_NODES), text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_stop_times_scan_reads_only_needed_columns(spark, folder):
    df = schedule.stops_per_route(silver_routes(spark, folder), silver_trips(spark, folder),
                                  silver_stop_times(spark, folder))
    text = plan_of(df)
    assert "ReadSchema: struct<trip_id:string,stop_id:string>" in text


def test_trip_counts_aggregate_before_the_join(spark, folder):
    df = schedule.route_trip_counts(silver_routes(spark, folder), silver_trips(spark, folder))
    text = plan_of(df)
    assert "partial_count" in text
