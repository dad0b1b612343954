"""Data-quality reports: what the schedule and delay results silently drop or multiply.

Each report is a grouped count followed, where it needs one, by an anti join
on distinct keys; counts are formed with partial aggregation before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import blank_to_null, date_cast_ok, int_cast_ok
from farebox.operators.schedule import stops_per_route


def routes_without_stop_times(routes: DataFrame, trips: DataFrame,
                              stop_times: DataFrame) -> DataFrame:
    """Distinct route ids with no row in stops-per-route, and their trip rows."""
    route_ids = routes.select("route_id").where(F.col("route_id").isNotNull()).distinct()
    reached = stops_per_route(routes, trips, stop_times).select("route_id")
    missing = route_ids.join(reached, "route_id", "left_anti")
    trip_rows = (trips.where(F.col("route_id").isNotNull()).groupBy("route_id")
                 .agg(F.count(F.lit(1)).alias("trips")))
    return missing.join(trip_rows, "route_id", "left").select(
        "route_id", F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips"))


def orphan_trips(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Trip rows whose route id is NULL or equals no route id.

    Rows with a NULL route id are orphans by definition and skip the join, so
    they are not all hashed into the one partition that NULL keys share.
    """
    cols = ["route_id", "trip_id", "service_id", "direction_id"]
    route_ids = routes.select("route_id").where(F.col("route_id").isNotNull()).distinct()
    keyed = trips.where(F.col("route_id").isNotNull()).join(route_ids, "route_id", "left_anti")
    return keyed.select(*cols).unionByName(trips.where(F.col("route_id").isNull()).select(*cols))


def orphan_stop_times(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Trip ids of stop times (NULL included) that equal no trip id, with their rows."""
    per_trip = stop_times.groupBy("trip_id").agg(F.count(F.lit(1)).alias("stop_time_rows"))
    trip_ids = trips.select("trip_id").where(F.col("trip_id").isNotNull()).distinct()
    return per_trip.join(trip_ids, "trip_id", "left_anti").select(
        "trip_id", F.col("stop_time_rows").cast("bigint").alias("stop_time_rows"))


def unknown_stop_ids(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Non-NULL stop ids used in stop times but absent from the stops file."""
    per_stop = (stop_times.where(F.col("stop_id").isNotNull()).groupBy("stop_id")
                .agg(F.count(F.lit(1)).alias("stop_time_rows")))
    known = stops.select("stop_id").where(F.col("stop_id").isNotNull()).distinct()
    return per_stop.join(known, "stop_id", "left_anti").select(
        "stop_id", F.col("stop_time_rows").cast("bigint").alias("stop_time_rows"))


def repeated_rows(table: DataFrame, table_name: str) -> DataFrame:
    """One row: groups of identical rows (NULL equal to NULL, '' distinct from NULL).

    Rows are counted by a hash, which takes far less memory than whole rows.
    Only rows that share their hash with another are then compared in full.
    """
    hashed = table.withColumn("_hash", F.xxhash64(*table.columns))
    hashes = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n"))
    shared = hashed.join(hashes.where("n > 1").select("_hash"), "_hash", "left_semi")
    groups = shared.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("n"))
    single = hashes.where("n = 1").agg(F.count(F.lit(1)).alias("distinct_rows"), F.lit(0).cast("bigint").alias("repeated_groups"),
                                       F.lit(0).cast("bigint").alias("extra_rows"))
    several = groups.agg(F.count(F.lit(1)), F.count_if(F.col("n") > 1), F.coalesce(F.sum(F.col("n") - 1), F.lit(0)))
    return single.union(several).agg(*[F.sum(c).alias(c) for c in single.columns]).select(
        F.lit(table_name).alias("table_name"), "*")


def short_name_collisions(routes: DataFrame) -> DataFrame:
    """Short names held by two or more distinct route ids, with those ids sorted."""
    pairs = (routes.select("route_short_name", "route_id")
             .where(F.col("route_short_name").isNotNull() & F.col("route_id").isNotNull())
             .distinct())
    per_name = pairs.groupBy("route_short_name").agg(
        F.count(F.lit(1)).alias("routes"), F.collect_list("route_id").alias("ids"))
    return per_name.where(F.col("routes") >= 2).select(
        "route_short_name", F.col("routes").cast("bigint").alias("routes"),
        F.sort_array("ids").alias("route_ids"))


def _violations(df: DataFrame, table_name: str, checks) -> DataFrame:
    """Failing raw values of one table in a single pass.

    ``checks`` lists ``(column_name, raw text expression, check)``; each row
    contributes one entry per failing check, so the table is read once
    however many of its columns are checked.
    """
    failing = F.array(*[
        F.when(~ok(raw), F.struct(F.lit(name).alias("column_name"), raw.alias("raw_value")))
        for name, raw, ok in checks
    ])
    bad = df.select(F.explode(F.filter(failing, lambda v: v.isNotNull())).alias("v"))
    return (bad.groupBy("v.column_name", "v.raw_value")
            .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
            .select(F.lit(table_name).alias("table_name"), "column_name", "raw_value",
                    "occurrences"))


def silver_cast_violations(routes: DataFrame, trips: DataFrame, stop_times: DataFrame,
                           bronze_delay: DataFrame) -> DataFrame:
    """Every distinct bronze value that a silver cast would reject, with its count."""
    parts = [
        _violations(routes, "routes", [("route_type", F.col("route_type"), int_cast_ok)]),
        _violations(trips, "trips", [
            ("direction_id", blank_to_null(F.col("direction_id")), int_cast_ok)]),
        _violations(stop_times, "stop_times", [
            ("stop_sequence", F.col("stop_sequence"), int_cast_ok)]),
        _violations(bronze_delay, "delay", [
            ("report_date", F.col("report_date"), date_cast_ok),
            ("min_delay", F.col("min_delay"), int_cast_ok),
            ("min_gap", F.col("min_gap"), int_cast_ok),
            ("vehicle", F.col("vehicle"), int_cast_ok),
        ]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
