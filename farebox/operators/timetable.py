"""The timetable as times: estimated stop times, trips on the road, journeys.

Clock times are text with an hour that may pass 24; here they are seconds
after midnight of the service day. Rows are reduced by partial aggregation
before they meet by trip, so repeated rows never pile up in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.joins import bounded_broadcast
from farebox.operators.schedule import CLOCK_TIME


def clock_seconds(text: Column) -> Column:
    """Seconds after midnight of 'H:MM:SS' or 'HH:MM:SS'; NULL for any other text."""
    part = F.split(text, ":")
    return F.when(text.rlike(CLOCK_TIME), part[0].cast("bigint") * 3600 + part[1].cast("bigint") * 60 + part[2].cast("bigint"))


def with_clock(stop_times: DataFrame) -> DataFrame:
    """``stop_times`` with ``arrives`` and ``departs`` in seconds; the only time of a row serves as both."""
    arrives, departs = clock_seconds(F.col("arrival_time")), clock_seconds(F.col("departure_time"))
    return stop_times.withColumns({"arrives": F.coalesce(arrives, departs), "departs": F.coalesce(departs, arrives)})


def estimated_stop_times(stop_times: DataFrame) -> DataFrame:
    """One row per trip, sequence and stop, with times at untimed stops drawn from the timed ones around them.

    Takes silver stop times. Between two timed positions the time passes evenly
    by position, rounded down to a second. Before the first and after the last
    timed position both times are NULL.
    """
    rows = (with_clock(stop_times).where("trip_id IS NOT NULL AND stop_sequence IS NOT NULL")
            .groupBy("trip_id", "stop_sequence", "stop_id")
            .agg(F.min("arrives").alias("arrives"), F.max("departs").alias("departs")))
    place = Window.partitionBy("trip_id", "stop_sequence")
    onward = Window.partitionBy("trip_id").orderBy("stop_sequence")
    back = Window.partitionBy("trip_id").orderBy(F.desc("stop_sequence"))
    so_far = (Window.unboundedPreceding, Window.currentRow)
    timed = F.col("arrives").isNotNull()
    around = (rows.withColumns({"arrives": F.min("arrives").over(place), "departs": F.max("departs").over(place)})
              .withColumn("p", F.dense_rank().over(onward).cast("bigint"))
              .withColumn("before", F.last(F.when(timed, F.struct("p", F.col("departs").alias("t"))), True)
                          .over(onward.rowsBetween(*so_far)))
              .withColumn("after", F.last(F.when(timed, F.struct("p", F.col("arrives").alias("t"))), True)
                          .over(back.rowsBetween(*so_far))))
    # pmod makes the division round down for negative spans too.
    drawn = F.expr("before.t + ((after.t - before.t) * (p - before.p) "
                   "- pmod((after.t - before.t) * (p - before.p), after.p - before.p)) div (after.p - before.p)")
    return around.select(
        "trip_id", "stop_sequence", "stop_id",
        F.when(timed, F.col("arrives")).otherwise(drawn).alias("arrival_seconds"),
        F.when(timed, F.col("departs")).otherwise(drawn).alias("departure_seconds"), (~timed).alias("estimated"))


def trip_spans(stop_times: DataFrame) -> DataFrame:
    """Per trip id with a clock time: its first and last second on the road."""
    return (with_clock(stop_times).where("trip_id IS NOT NULL AND arrives IS NOT NULL").groupBy("trip_id")
            .agg(F.min(F.least("arrives", "departs")).alias("starts"), F.max(F.greatest("arrives", "departs")).alias("ends")))


def peak_trips_running(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Per service: its trips, the most of them on the road in one second, and the first such second.

    Trips are summed to their starts and ends per second before the running
    total, so a service never orders more rows than its day has seconds.
    """
    runs = trips.select("service_id", "trip_id").distinct().join(trip_spans(stop_times), "trip_id")
    changes = (runs.select("service_id", F.inline(F.array(
        F.struct(F.col("starts").alias("second"), F.lit(1).alias("change"), F.lit(1).alias("trip")),
        F.struct((F.col("ends") + 1).alias("second"), F.lit(-1).alias("change"), F.lit(0).alias("trip")))))
        .groupBy("service_id", "second").agg(F.sum("change").alias("change"), F.sum("trip").alias("trips")))
    running = F.sum("change").over(Window.partitionBy("service_id").orderBy("second"))
    return (changes.withColumn("running", running).groupBy("service_id")
            .agg(F.sum("trips").alias("trips"), F.max(F.struct("running", (-F.col("second")).alias("early"))).alias("peak"))
            .select("service_id", "trips", F.col("peak.running").alias("peak_trips"), (-F.col("peak.early")).alias("peak_seconds")))


def earliest_arrivals(trips: DataFrame, stop_times: DataFrame, stored: Callable[[DataFrame, str], DataFrame],
                      start_stop: str = "1001", start_seconds: int = 8 * 3600, service: str = "WK") -> DataFrame:
    """How soon each stop can be reached from ``start_stop``, and with how few rides.

    Takes silver trips and silver stop times that keep ``pickup_type`` and
    ``drop_off_type``. Each pass adds one ride to all journeys at once: riders
    board wherever they can be, and the earliest boarding so far along each trip
    decides where it takes them. Passes end when no stop is reached sooner.
    ``stored`` writes a table to shared storage and reads it back.
    """
    served = trips.where(F.col("service_id") == service).select("trip_id").distinct()
    doors = (stop_times.where("trip_id IS NOT NULL AND stop_sequence IS NOT NULL AND stop_id IS NOT NULL")
             .groupBy("trip_id", "stop_sequence", "stop_id").agg(
                 F.bool_or(F.coalesce(F.col("pickup_type") != "1", F.lit(True))).alias("boards"),
                 F.bool_or(F.coalesce(F.col("drop_off_type") != "1", F.lit(True))).alias("leaves")))
    calls = stored(estimated_stop_times(stop_times).where("arrival_seconds IS NOT NULL")
                   .join(served, "trip_id", "left_semi").join(doors, ["trip_id", "stop_sequence", "stop_id"])
                   .select("trip_id", "stop_sequence", "stop_id", "arrival_seconds", "departure_seconds", "boards", "leaves"),
                   "calls")
    reached = stored(calls.sparkSession.range(1).select(
        F.lit(start_stop).alias("stop_id"), F.lit(start_seconds).cast("bigint").alias("arrival_seconds"),
        F.lit(0).alias("rides")), "reached")
    earlier = Window.partitionBy("trip_id").orderBy("stop_sequence").rangeBetween(Window.unboundedPreceding, -1)
    rides = 0
    while True:
        rides += 1
        # Only stops reached sooner in the last pass can improve others.
        fresh = reached.where(F.col("rides") == rides - 1).select("stop_id", F.col("arrival_seconds").alias("there"))
        boarding = F.when(F.col("boards") & (F.col("there") <= F.col("departure_seconds")), F.col("departure_seconds"))
        taken = (calls.join(bounded_broadcast(fresh), "stop_id", "left")
                 .withColumn("boarded", F.min(boarding).over(earlier))
                 .where(F.col("leaves") & (F.col("boarded") <= F.col("arrival_seconds")))
                 .groupBy("stop_id").agg(F.min("arrival_seconds").alias("arrival_seconds"))
                 .withColumn("rides", F.lit(rides)))
        # The earliest arrival wins, and of equal ones that with fewer rides.
        reached = stored(reached.unionByName(taken).groupBy("stop_id").agg(
            F.min(F.struct("arrival_seconds", "rides")).alias("best")).select("stop_id", "best.*"), "reached")
        if reached.where(F.col("rides") == rides).isEmpty():
            return reached
