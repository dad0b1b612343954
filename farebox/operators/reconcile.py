"""Route reconciliation between delay logs and the schedule.

Delay logs name a route by its number; the schedule by ``route_short_name``.
The cross-reference matches them as exact text (no further trimming, case
kept), so a lettered short name never matches, and two routes sharing a short
name give two rows.

Delay records are aggregated per route number before any join, so the joins
see one row per route number rather than one per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import rounded_mean, rounded_ratio
from farebox.operators.delays import delay_routes, has_delay, has_route
from farebox.operators.joins import collect_small

#: Distinct delay routes up to which they travel with the plan.
FEW_ROUTES = 20_000


def route_xref(delay: DataFrame, routes: DataFrame) -> DataFrame:
    """Each distinct delay route, left-joined to routes with that short name."""
    return xref_for_routes(delay_routes(delay), routes)


def xref_for_routes(delay_route_values: DataFrame, routes: DataFrame) -> DataFrame:
    """The cross-reference rows of the distinct route values in ``delay_route_values``.

    Distinct delay route numbers are few next to the routes table. Up to a
    bound they are fetched once, so that the delay records behind them are read
    once, and broadcast to pick out the routes that can match; only those take
    part in the outer join, and the routes table is not shuffled.
    """
    distinct = delay_route_values.select("route").distinct()
    few = collect_small(distinct, FEW_ROUTES)
    d = distinct if few is None else F.broadcast(few)
    r = routes.select(F.col("route_short_name").alias("route"),
                      F.col("route_id").alias("gtfs_route_id"),
                      F.col("route_long_name").alias("gtfs_route_name"))
    candidates = r.where(F.col("route").isNotNull()).join(d, "route", "left_semi")
    return d.join(candidates, "route", "left").select(
        F.col("route").alias("delay_route"), "gtfs_route_id", "gtfs_route_name",
        F.col("gtfs_route_id").isNotNull().alias("matched"))


def route_match_rate(xref: DataFrame) -> DataFrame:
    """Share of distinct delay routes with at least one matched schedule route."""
    per_route = xref.groupBy("delay_route").agg(F.max(F.col("matched").cast("int")).alias("m"))
    totals = per_route.agg(F.count(F.lit(1)).alias("n"), F.sum("m").alias("k"))
    return totals.select(
        F.col("n").cast("bigint").alias("delay_routes"),
        F.coalesce(F.col("k"), F.lit(0)).cast("bigint").alias("matched_routes"),
        rounded_ratio(F.coalesce(F.col("k"), F.lit(0)), F.col("n"), places=4, precision=10)
        .alias("match_rate"))


def route_totals(delay: DataFrame) -> DataFrame:
    """Per delay route: sum and count of non-NULL delays (one row per route number)."""
    return (delay.where(has_delay() & has_route()).groupBy("route")
            .agg(F.sum("min_delay").alias("s"), F.count(F.lit(1)).alias("n")))


def delay_by_gtfs_route(delay: DataFrame, xref: DataFrame | None = None,
                        routes: DataFrame | None = None) -> DataFrame:
    """Delay records attached to schedule routes through matched cross-reference rows.

    A record matching two schedule routes counts for both, and a repeated
    cross-reference row counts twice, as a row-level join would. Given
    ``routes`` instead of ``xref``, the cross-reference is built for the routes
    that have records only, so the delay records are read once.
    """
    totals = route_totals(delay)
    if xref is None:
        xref = xref_for_routes(totals, routes)
    matched = xref.where(F.col("matched")).select(
        F.col("delay_route").alias("route"), "gtfs_route_id", "gtfs_route_name")
    per_route = totals.join(matched, "route")
    agg = per_route.groupBy("gtfs_route_id").agg(
        F.max("gtfs_route_name").alias("gtfs_route_name"),
        F.sum("s").alias("s"), F.sum("n").alias("n"))
    return agg.select("gtfs_route_id", "gtfs_route_name",
                      rounded_mean(F.col("s"), F.col("n")).alias("avg_delay_minutes"),
                      F.col("n").cast("bigint").alias("delay_records"),
                      F.col("s").cast("bigint").alias("total_delay_minutes"))


def delay_minutes_per_trip(by_gtfs_route: DataFrame, trip_counts: DataFrame) -> DataFrame:
    """Attached delay minutes per scheduled trip, per schedule route."""
    trips = trip_counts.groupBy("route_id").agg(F.sum("trip_count").alias("trip_count"))
    minutes = by_gtfs_route.select(F.col("gtfs_route_id").alias("route_id"),
                                   "total_delay_minutes")
    return minutes.join(trips, "route_id").select(
        "route_id", F.col("total_delay_minutes").cast("bigint").alias("total_delay_minutes"),
        F.col("trip_count").cast("bigint").alias("trip_count"),
        rounded_ratio(F.col("total_delay_minutes"), F.col("trip_count")).alias("minutes_per_trip"))


def unmatched_delay_routes(delay: DataFrame, routes: DataFrame) -> DataFrame:
    """Delay route numbers equal to no schedule short name, with their records and minutes."""
    per_route = (delay.where(has_route()).groupBy("route").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("min_delay").alias("minutes"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date")))
    names = routes.select(F.col("route_short_name").alias("route")).where(has_route()).distinct()
    return per_route.join(names, "route", "left_anti").select(
        "route", F.col("records").cast("bigint").alias("records"),
        F.coalesce(F.col("minutes"), F.lit(0)).cast("bigint").alias("delay_minutes"),
        "first_date", "last_date")


def plain_name(name: Column) -> Column:
    """A place name in lower case, with single spaces and none at the ends."""
    return F.lower(F.trim(F.regexp_replace(name, r"[ \t\r\n]+", " ")))


def delay_location_stops(delay: DataFrame, stops: DataFrame) -> DataFrame:
    """Delay per free-text location, with every stop of that name, or a NULL stop if there is none."""
    places = (delay.where("min_delay IS NOT NULL").groupBy(plain_name(F.col("location")).alias("location"))
              .agg(F.count(F.lit(1)).alias("delay_records"), F.sum("min_delay").cast("bigint").alias("total_delay_minutes"))
              .where("location <> ''"))
    named = stops.where("stop_id IS NOT NULL").select(plain_name(F.col("stop_name")).alias("location"), "stop_id").distinct()
    return places.join(named, "location", "left").select("location", "stop_id", "delay_records", "total_delay_minutes")
