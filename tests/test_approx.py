"""Approximate results against brute-force exact ones over the sf0.01 tables."""

from __future__ import annotations

import pytest
from helpers import data_dir

from farebox.plans import delay_jobs, schedule_jobs


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_approx_stops_within_five_percent(spark, folder):
    exact = {r.route_id: r.stop_count for r in schedule_jobs.stops_per_route(spark, folder).collect()}
    approx = {r.route_id: r.approx_stop_count
              for r in schedule_jobs.approx_stops_per_route(spark, folder).collect()}
    assert set(exact) == set(approx)
    for route, n in exact.items():
        assert (approx[route] == 0) if n == 0 else abs(approx[route] - n) <= 0.05 * n


def test_approx_avg_stops(spark, folder):
    exact = schedule_jobs.stops_per_route(spark, folder).toPandas()
    row = schedule_jobs.approx_avg_stops_per_route(spark, folder).collect()[0]
    assert row.routes_counted == len(exact)
    assert abs(row.approx_avg_stops - exact.stop_count.mean()) <= 0.05 * exact.stop_count.mean()


def test_quantile_ranks_within_one_percent(spark, folder):
    delay = delay_jobs.avg_delay_by_route  # routes must match the exact per-route table
    routes = {r.route for r in delay(spark, folder).collect()}
    got = {r.route: r for r in delay_jobs.delay_quantiles_by_route(spark, folder).collect()}
    assert set(got) == routes
    from farebox.plans.inputs import silver_delay
    values = (silver_delay(spark, folder).where("min_delay is not null and route is not null")
              .select("route", "min_delay").toPandas().groupby("route")["min_delay"])
    for route, series in values:
        ordered = sorted(series)
        n = len(ordered)
        slack = max(1, 0.01 * n)
        for value, q in ((got[route].median_delay, 0.5), (got[route].p90_delay, 0.9)):
            ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
            assert ranks, (route, value)
            assert min(abs(rank - q * n) for rank in ranks) <= slack + 1
        assert got[route].delay_records == n


def test_approx_routes_by_year(spark, folder):
    from farebox.plans.inputs import silver_delay
    pdf = silver_delay(spark, folder).select("year", "route").toPandas()
    exact = pdf.dropna().groupby("year")["route"].nunique()
    got = {r.year: r for r in delay_jobs.approx_delay_routes_by_year(spark, folder).collect()}
    assert set(got) == set(exact.index)
    for year, n in exact.items():
        assert abs(got[year].approx_routes - n) <= 0.05 * n
        assert got[year].delay_records == int((pdf.year == year).sum())
