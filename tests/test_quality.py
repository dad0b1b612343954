"""Validation of bronze values against the silver casts (values made up for the test)."""

from __future__ import annotations

import golden

from farebox.operators.quality import repeated_rows, silver_cast_violations
from farebox.sources.tables import GTFS_COLUMNS


def test_every_failing_value_is_listed_once_with_its_count(spark):
    routes = golden.gtfs(spark, "routes", [
        ("r1", None, "1", "A", None, " 3 ", None, None, None),
        ("r2", None, "2", "B", None, "3.0", None, None, None),
        ("r3", None, "3", "C", None, "3.0", None, None, None),
        ("r4", None, "4", "D", None, None, None, None, None)])
    trips = golden.gtfs(spark, "trips", [
        ("r1", "wk", "t1", None, None, "", None, None, None, None),
        ("r1", "wk", "t2", None, None, " ", None, None, None, None),
        ("r1", "wk", "t3", None, None, "+1", None, None, None, None)])
    stop_times = golden.gtfs(spark, "stop_times", [
        ("t1", None, None, "s1", "x", None, None, None, None),
        ("t1", None, None, "s2", " 2", None, None, None, None)])
    delay_columns = ["report_date", "route", "time", "day", "location", "incident", "min_delay",
                     "min_gap", "direction", "vehicle", "_year"]
    bronze = spark.createDataFrame([
        ("2024", "7", None, None, None, None, "10.0", "5", None, "1", 2024),
        ("2024-01-02 junk", "7", None, None, None, None, " 12 ", "+5", None, "007", 2024),
        ("2024-01-02", "7", None, None, None, None, "999", "-1", None, "2147483648", 2024)],
        ", ".join(f"{c} string" for c in delay_columns[:-1]) + ", _year int")
    got = {(r.table_name, r.column_name, r.raw_value): r.occurrences
           for r in silver_cast_violations(routes, trips, stop_times, bronze).collect()}
    assert got == {
        ("routes", "route_type", "3.0"): 2,
        ("trips", "direction_id", " "): 1,
        ("stop_times", "stop_sequence", "x"): 1,
        ("delay", "report_date", "2024"): 1,
        ("delay", "report_date", "2024-01-02 junk"): 1,
        ("delay", "min_delay", "10.0"): 1,
        ("delay", "vehicle", "2147483648"): 1,
    }
    assert GTFS_COLUMNS["routes"][5] == "route_type"


def test_repeated_rows_are_counted_by_hash_and_compared_in_full(spark):
    # NULLs leave a hash as it is, so the first two rows share theirs.
    table = spark.createDataFrame([("a", None), (None, "a"), ("b", ""), ("b", ""), ("b", None), ("c", "d")], "x string, y string")
    found = repeated_rows(table, "t")
    assert [tuple(r) for r in found.collect()] == [("t", 5, 1, 1)]
    assert [tuple(r) for r in repeated_rows(table.limit(0), "t").collect()] == [("t", 0, 0, 0)]
    # Rows whose hash is their own are never grouped by their columns.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan and "Aggregate [_hash" in plan
