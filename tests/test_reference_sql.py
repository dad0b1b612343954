"""Each job against its reference SQL, at sf0.01 and on the table copy with odd rows."""

from __future__ import annotations

import os

import pytest
from helpers import assert_same_rows, data_dir

from farebox.plans import catalog_jobs as C
from farebox.plans import delay_jobs as D
from farebox.plans import layer_jobs as L
from farebox.plans import schedule_jobs as S

CASES = {
    "clean_routes": (S.clean_routes, S.CLEAN_ROUTES_SQL),
    "clean_trips": (S.clean_trips, S.CLEAN_TRIPS_SQL),
    "clean_stop_times": (S.clean_stop_times, S.CLEAN_STOP_TIMES_SQL),
    "stops_per_route": (S.stops_per_route, S.STOPS_PER_ROUTE_SQL),
    "avg_stops_per_route": (S.avg_stops_per_route, S.AVG_STOPS_PER_ROUTE_SQL),
    "route_trip_counts": (S.route_trip_counts, S.ROUTE_TRIP_COUNTS_SQL),
    "top_scheduled_routes": (S.top_scheduled_routes, S.TOP_SCHEDULED_ROUTES_SQL),
    "stops_per_trip": (S.stops_per_trip, S.STOPS_PER_TRIP_SQL),
    "busiest_stops": (S.busiest_stops, S.BUSIEST_STOPS_SQL),
    "trips_by_service_direction": (S.trips_by_service_direction, S.TRIPS_BY_SERVICE_DIRECTION_SQL),
    "routes_without_stop_times": (S.routes_without_stop_times, S.ROUTES_WITHOUT_STOP_TIMES_SQL),
    "orphan_trips": (S.orphan_trips, S.ORPHAN_TRIPS_SQL),
    "orphan_stop_times": (S.orphan_stop_times, S.ORPHAN_STOP_TIMES_SQL),
    "unknown_stop_ids": (S.unknown_stop_ids, S.UNKNOWN_STOP_IDS_SQL),
    "repeated_gtfs_rows": (S.repeated_gtfs_rows, S.REPEATED_GTFS_ROWS_SQL),
    "short_name_collisions": (S.short_name_collisions, S.SHORT_NAME_COLLISIONS_SQL),
    "delay_header_map": (D.delay_header_map, D.DELAY_HEADER_MAP_SQL),
    "delay_conformed": (D.delay_conformed, D.DELAY_CONFORMED_SQL),
    "header_drift_report": (D.header_drift_report, D.HEADER_DRIFT_REPORT_SQL),
    "ragged_delay_lines": (D.ragged_delay_lines, D.RAGGED_DELAY_LINES_SQL),
    "repeated_delay_records": (D.repeated_delay_records, D.REPEATED_DELAY_RECORDS_SQL),
    "clean_delay": (D.clean_delay, D.CLEAN_DELAY_SQL),
    "avg_delay": (D.avg_delay, D.AVG_DELAY_SQL),
    "avg_delay_by_route": (D.avg_delay_by_route, D.AVG_DELAY_BY_ROUTE_SQL),
    "least_reliable_routes": (D.least_reliable_routes, D.LEAST_RELIABLE_ROUTES_SQL),
    "avg_delay_by_year": (D.avg_delay_by_year, D.AVG_DELAY_BY_YEAR_SQL),
    "avg_delay_by_route_year": (D.avg_delay_by_route_year, D.AVG_DELAY_BY_ROUTE_YEAR_SQL),
    "avg_delay_by_incident": (D.avg_delay_by_incident, D.AVG_DELAY_BY_INCIDENT_SQL),
    "avg_delay_by_weekday": (D.avg_delay_by_weekday, D.AVG_DELAY_BY_WEEKDAY_SQL),
    "avg_delay_by_month": (D.avg_delay_by_month, D.AVG_DELAY_BY_MONTH_SQL),
    "worst_delay_days": (D.worst_delay_days, D.WORST_DELAY_DAYS_SQL),
    "late_delay_records": (D.late_delay_records, D.LATE_DELAY_RECORDS_SQL),
    "delay_routes": (D.delay_routes, D.DELAY_ROUTES_SQL),
    "route_xref": (D.route_xref, D.ROUTE_XREF_SQL),
    "route_match_rate": (D.route_match_rate, D.ROUTE_MATCH_RATE_SQL),
    "unmatched_delay_routes": (D.unmatched_delay_routes, D.UNMATCHED_DELAY_ROUTES_SQL),
    "delay_by_gtfs_route": (D.delay_by_gtfs_route, D.DELAY_BY_GTFS_ROUTE_SQL),
    "delay_minutes_per_trip": (D.delay_minutes_per_trip, D.DELAY_MINUTES_PER_TRIP_SQL),
    "catalog_resources": (C.catalog_resources, C.CATALOG_RESOURCES_SQL),
    "pick_gtfs_archive": (C.pick_gtfs_archive, C.PICK_GTFS_ARCHIVE_SQL),
    "pick_delay_resources": (C.pick_delay_resources, C.PICK_DELAY_RESOURCES_SQL),
    "ingest_plan": (C.ingest_plan, C.INGEST_PLAN_SQL),
    "landing_paths": (C.landing_paths, C.LANDING_PATHS_SQL),
    "gtfs_snapshot_load": (L.gtfs_snapshot_load, L.GTFS_SNAPSHOT_LOAD_SQL),
    "delay_year_replace": (L.delay_year_replace, L.DELAY_YEAR_REPLACE_SQL),
    "load_counts": (L.load_counts, L.LOAD_COUNTS_SQL),
    "reload_one_year": (L.reload_one_year, L.RELOAD_ONE_YEAR_SQL),
    "silver_stage": (L.silver_stage, L.SILVER_STAGE_SQL),
    "gold_stage": (L.gold_stage, L.GOLD_STAGE_SQL),
    "gold_reports": (L.gold_reports, L.GOLD_REPORTS_SQL),
    "least_reliable_routes_by_year": (D.least_reliable_routes_by_year,
                                      D.LEAST_RELIABLE_ROUTES_BY_YEAR_SQL),
    "stop_events_by_hour": (S.stop_events_by_hour, S.STOP_EVENTS_BY_HOUR_SQL),
    "silver_cast_violations": (D.silver_cast_violations, D.SILVER_CAST_VIOLATIONS_SQL),
}

ORDERED = {"route_trip_counts", "top_scheduled_routes", "avg_delay_by_route",
           "least_reliable_routes", "worst_delay_days", "busiest_stops", "gold_reports"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    assert_same_rows(job(spark, path), sql, path, ordered=name in ORDERED)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delay_lineage_matches_reference_apart_from_load_time(spark, folder):
    path = data_dir(folder)
    df = D.delay_lineage(spark, path)
    assert df.select("_ingested_at").distinct().count() == 1
    assert_same_rows(df.drop("_ingested_at"), D.DELAY_LINEAGE_SQL, path)
