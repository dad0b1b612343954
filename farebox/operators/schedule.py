"""Schedule results: stops and trips per route, from the silver GTFS tables.

Scale notes. Trips per route are long-tailed (one route may hold a large
share of all trips) and one interchange stop holds a tenth of stop times, so
no job shuffles raw rows on a route or stop key alone:

* counts are pre-aggregated before joining (``count`` per trip or route with
  map-side partial aggregation) and multiplied back by row multiplicities,
  which keeps 'a repeated row counts again' exact;
* distinct (route, stop) pairs are formed with a shuffle on both keys, then
  counted per route with a partial aggregate;
* the only large join is stop times to trips on ``trip_id``, a key with a
  bounded number of rows each.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import rounded_mean, rounded_ratio


def trip_routes(routes: DataFrame, trips: DataFrame) -> DataFrame:
    """Distinct ``(route_id, trip_id)`` pairs of trips whose route exists."""
    route_ids = routes.select("route_id").where(F.col("route_id").isNotNull())
    return (trips.select("route_id", "trip_id")
            .where(F.col("trip_id").isNotNull())
            .join(route_ids, "route_id", "left_semi")
            .distinct())


def route_stop_pairs(routes: DataFrame, trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Distinct ``(route_id, stop_id)`` over the routes-trips-stop times joins.

    ``stop_id`` may be NULL, which keeps routes whose stop ids are all NULL.
    """
    # Stop times go straight into the join on trip_id (one exchange, or none
    # when they are bucketed by trip); repeats are removed once, on the
    # (route, stop) pairs, with map-side partial aggregation.
    st = stop_times.select("trip_id", "stop_id").where(F.col("trip_id").isNotNull())
    return st.join(trip_routes(routes, trips), "trip_id").select("route_id", "stop_id").distinct()


def stops_per_route(routes: DataFrame, trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Distinct non-NULL stops per route with at least one joined stop time."""
    pairs = route_stop_pairs(routes, trips, stop_times)
    return pairs.groupBy("route_id").agg(F.count("stop_id").alias("stop_count"))


def avg_stops_per_route(per_route: DataFrame, count_col: str = "stop_count") -> DataFrame:
    """One row: exact rounded mean of per-route stop counts and the routes counted."""
    agg = per_route.agg(F.sum(count_col).alias("s"), F.count(F.lit(1)).alias("n"))
    return agg.select(rounded_mean(F.col("s"), F.col("n")).alias("avg_stops_per_route"),
                      F.col("n").cast("bigint").alias("routes_counted"))


def approx_stops_per_route(routes: DataFrame, trips: DataFrame, stop_times: DataFrame,
                           log_size: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct stops per route, near exact for small routes.

    Skips the (route, stop) distinct shuffle: each map task folds its rows into
    one sketch per route, and only sketches are shuffled.
    """
    st = stop_times.select("trip_id", "stop_id").where(F.col("trip_id").isNotNull())
    joined = st.join(trip_routes(routes, trips), "trip_id")
    return joined.groupBy("route_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("stop_id", log_size)).cast("double").alias("approx_stop_count"))


def approx_avg_stops_per_route(approx: DataFrame) -> DataFrame:
    """Mean of the per-route estimates, with the exact number of routes."""
    return approx.agg(F.avg("approx_stop_count").cast("double").alias("approx_avg_stops"),
                      F.count(F.lit(1)).cast("bigint").alias("routes_counted"))


def _route_multiplicity(routes: DataFrame, *keys: str) -> DataFrame:
    return routes.where(F.col("route_id").isNotNull()).groupBy("route_id", *keys).agg(
        F.count(F.lit(1)).alias("route_rows"))


def route_trip_counts(routes: DataFrame, trips: DataFrame) -> DataFrame:
    """Joined rows per (route_id, short name, long name), most trips first.

    Trips are counted per route before the join, so a heavy route is summed
    map-side; repeated route or trip rows still multiply the count.
    """
    per_route = (trips.where(F.col("route_id").isNotNull()).groupBy("route_id")
                 .agg(F.count(F.lit(1)).alias("trips")))
    named = _route_multiplicity(routes, "route_short_name", "route_long_name")
    joined = named.join(per_route, "route_id")
    return (joined.select("route_id", "route_short_name", "route_long_name",
                          (F.col("route_rows") * F.col("trips")).cast("bigint").alias("trip_count"))
            .orderBy(F.desc("trip_count"), "route_id",
                     F.asc_nulls_first("route_short_name"), F.asc_nulls_first("route_long_name")))


def top_scheduled_routes(trip_counts: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` routes of the trip ranking, with their names."""
    return (trip_counts.orderBy(F.desc("trip_count"), "route_id",
                                F.asc_nulls_first("route_short_name"),
                                F.asc_nulls_first("route_long_name"))
            .limit(k)
            .select("route_short_name", "route_long_name", "trip_count"))


def trips_by_service_direction(routes: DataFrame, trips: DataFrame) -> DataFrame:
    """Joined trip rows per (route_id, service_id, direction_id)."""
    per_key = (trips.where(F.col("route_id").isNotNull())
               .groupBy("route_id", "service_id", "direction_id")
               .agg(F.count(F.lit(1)).alias("n")))
    mult = _route_multiplicity(routes)
    return per_key.join(mult, "route_id").select(
        "route_id", "service_id", "direction_id",
        (F.col("n") * F.col("route_rows")).cast("bigint").alias("trips"))


def stops_per_trip(routes: DataFrame, trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Per route: distinct trips, mean and longest trip length in joined stop-time rows.

    A trip's length counts its joined rows, so repeated route, trip or stop
    time rows all multiply it, exactly as the three-way join would.
    """
    st_rows = (stop_times.where(F.col("trip_id").isNotNull()).groupBy("trip_id")
               .agg(F.count(F.lit(1)).alias("st_rows")))
    trip_rows = (trips.select("route_id", "trip_id")
                 .where(F.col("route_id").isNotNull() & F.col("trip_id").isNotNull())
                 .groupBy("route_id", "trip_id").agg(F.count(F.lit(1)).alias("trip_rows")))
    per_trip = (trip_rows.join(_route_multiplicity(routes), "route_id")
                .join(st_rows, "trip_id")
                .select("route_id", "trip_id",
                        (F.col("route_rows") * F.col("trip_rows") * F.col("st_rows")).alias("length")))
    per_route = per_trip.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("length").alias("rows"),
        F.max("length").alias("max_len"))
    return per_route.select(
        "route_id", F.col("trips").cast("bigint").alias("trips"),
        rounded_ratio(F.col("rows"), F.col("trips")).alias("avg_stops_per_trip"),
        F.col("max_len").cast("bigint").alias("max_stops_per_trip"))


def busiest_stops(routes: DataFrame, trips: DataFrame, stop_times: DataFrame,
                  k: int = 20) -> DataFrame:
    """The ``k`` stops with most stop-time rows, with the routes that reach them.

    Visits are counted with a partial aggregate; routes are then resolved only
    for the ``k`` winners, whose list is broadcast (its size is ``k``).
    """
    st = stop_times.where(F.col("stop_id").isNotNull())
    visits = st.groupBy("stop_id").agg(F.count(F.lit(1)).alias("visits"))
    top = visits.orderBy(F.desc("visits"), "stop_id").limit(k)
    top_ids = F.broadcast(top.select("stop_id"))
    hot_st = st.select("trip_id", "stop_id").join(top_ids, "stop_id", "left_semi")
    reached = (hot_st.where(F.col("trip_id").isNotNull())
               .join(trip_routes(routes, trips), "trip_id")
               .select("stop_id", "route_id").distinct()
               .groupBy("stop_id").agg(F.count(F.lit(1)).alias("routes")))
    return (top.join(reached, "stop_id", "left")
            .select("stop_id", F.col("visits").cast("bigint").alias("visits"),
                    F.coalesce(F.col("routes"), F.lit(0)).cast("bigint").alias("routes"))
            .orderBy(F.desc("visits"), "stop_id"))


TIME_SHAPE = r"^[0-9]{1,2}:[0-9]{2}:[0-9]{2}$"


def stop_events_by_hour(stop_times: DataFrame) -> DataFrame:
    """Scheduled stop events and distinct trips per service hour of the arrival time.

    Service hours pass 24 for trips after midnight ('25:30:00' is hour 25).
    Stop times without a clock time ('' or NULL, untimed stops) or with text
    of another shape are left out.
    """
    timed = (stop_times.where(F.col("arrival_time").rlike(TIME_SHAPE))
             .select(F.split("arrival_time", ":")[0].cast("int").alias("service_hour"), "trip_id"))
    events = timed.groupBy("service_hour").agg(F.count(F.lit(1)).alias("stop_events"))
    trips = (timed.where(F.col("trip_id").isNotNull()).distinct()
             .groupBy("service_hour").agg(F.count(F.lit(1)).alias("trips")))
    return events.join(trips, "service_hour", "left").select(
        F.col("service_hour").cast("int").alias("service_hour"),
        F.col("stop_events").cast("bigint").alias("stop_events"),
        F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips"))


def route_stop_coverage(routes: DataFrame, trips: DataFrame, stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Per route: its distinct stops, and how many of them the stops file lists."""
    listed = stops.select("stop_id", F.lit(1).alias("listed")).distinct()
    pairs = route_stop_pairs(routes, trips, stop_times).join(listed, "stop_id", "left")
    return pairs.groupBy("route_id").agg(
        F.count("stop_id").alias("stop_count"), F.count("listed").alias("known_stops")).withColumn(
        "coverage", rounded_ratio(F.col("known_stops"), F.col("stop_count"), places=4, precision=10))


CLOCK_TIME = r"\A[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z"


def stop_headways(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Mean and longest gap between departures of a route at a stop, per service and direction.

    Departures in the same second count once, so a group never holds more
    rows than a service day has seconds.
    """
    keys = ["route_id", "service_id", "direction_id", "stop_id"]
    clock = F.split("departure_time", ":")
    departs = (clock[0].cast("int") * 3600 + clock[1].cast("int") * 60 + clock[2].cast("int")).alias("departs")
    timed = stop_times.where(F.col("stop_id").isNotNull() & F.col("departure_time").rlike(CLOCK_TIME))
    served = trips.where(F.col("route_id").isNotNull()).select("trip_id", *keys[:3]).distinct()
    times = timed.select("trip_id", "stop_id", departs).join(served, "trip_id").select(*keys, "departs").distinct()
    gap = F.col("departs") - F.lag("departs").over(Window.partitionBy(*keys).orderBy("departs"))
    found = times.withColumn("gap", gap).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("departures"), F.sum("gap").alias("gaps"), F.max("gap").cast("bigint").alias("longest"))
    return found.where("departures > 1").select(
        *keys, "departures", rounded_ratio(F.col("gaps"), F.col("departures") - 1).alias("avg_headway_seconds"),
        F.col("longest").alias("max_headway_seconds"))


def schedule_updates_by_route(older: Mapping[str, DataFrame], newer: Mapping[str, DataFrame]) -> DataFrame:
    """Routes by how many of their trips were added, removed or changed between two feeds.

    Each feed maps 'trips' and 'stop_times' to raw tables. A trip changed if
    some stop time (sequence, stop and both clock times, as exact text) is in
    one feed only. Both feeds' rows meet in one aggregation, so a row is
    shuffled at most once, repeats melt away before that, and only the ids of
    changed trips go on.
    """
    def held_by(table: str, columns: list[str]) -> DataFrame:
        sides = [feed[table].where(F.col("trip_id").isNotNull()).select(
            *columns, F.lit(feed is older).alias("old"), F.lit(feed is newer).alias("new")) for feed in (older, newer)]
        return sides[0].unionAll(sides[1]).groupBy(*columns).agg(F.bool_or("old").alias("old"), F.bool_or("new").alias("new"))

    moved = held_by("stop_times", ["trip_id", "stop_sequence", "stop_id", "arrival_time", "departure_time"])
    moved = moved.where("old <> new").select("trip_id", F.lit(True).alias("moved")).distinct()
    trips = held_by("trips", ["route_id", "trip_id"]).where("route_id IS NOT NULL").join(moved, "trip_id", "left")
    counts = trips.groupBy("route_id").agg(
        F.count_if(F.expr("new AND NOT old")).alias("trips_added"), F.count_if(F.expr("old AND NOT new")).alias("trips_removed"),
        F.count_if(F.expr("old AND new AND moved")).alias("trips_changed"))
    return (counts.withColumn("updates", F.col("trips_added") + F.col("trips_removed") + F.col("trips_changed"))
            .where("updates > 0").orderBy(F.desc("updates"), "route_id"))
