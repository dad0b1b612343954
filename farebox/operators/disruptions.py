"""What delays did to the service: disruption episodes, the trips they hit, and their causes over the years.

Delay records pile up on a few routes, and a trip or an episode depends on
other rows of its route. No step orders or joins a route's records as they
are: they are first summed per moment, and long ranges are cut into blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import rounded_mean

DAY = 86_400
TIME_OF_DAY = r"\A([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"

#: Incident codes of the rolling file, and the labels that earlier years use.
INCIDENT_LABELS = {
    "CLEN": "Cleaning - Unsanitary",
    "COLL": "Collision",
    "DIVR": "Diversion",
    "EMSV": "Emergency Services",
    "GNRL": "General Delay",
    "HELD": "Held By",
    "INVS": "Investigation",
    "LATE": "Late Entering Service",
    "MECH": "Mechanical",
    "OFFR": "Utilized Off Route",
    "RDBK": "Road Blocked",
    "RELF": "Operator Relief",
    "SECU": "Security",
    "VISN": "Vision",
}


def second_of_day(time: Column) -> Column:
    """Seconds after midnight of 'HH:MM' or 'HH:MM:SS' with an hour below 24; NULL for any other text."""
    part = F.split(time, ":")
    return F.when(time.rlike(TIME_OF_DAY), part[0].cast("bigint") * 3600 + part[1].cast("bigint") * 60
                  + F.coalesce(F.get(part, F.lit(2)).cast("bigint"), F.lit(0)))


def placed_records(delay: DataFrame) -> DataFrame:
    """Records that name a route, a date, a time of day and a delay, with ``second``."""
    return delay.withColumn("second", second_of_day(F.col("time"))).where(
        "route IS NOT NULL AND report_date IS NOT NULL AND min_delay IS NOT NULL AND second IS NOT NULL")


def disruption_episodes(delay: DataFrame, block_days: int = 30) -> DataFrame:
    """Spans of overlapping or touching delays per route, with their records and logged minutes.

    A route's timeline is cut into blocks of ``block_days``. How far earlier
    blocks reach, and the episode open at their end, come from one row per
    block, so no task orders more than the seconds of one block.
    """
    start = F.unix_date("report_date").cast("bigint") * DAY + F.col("second")
    spans = (placed_records(delay).where("min_delay > 0")
             .groupBy("route", start.alias("start"))
             .agg((F.col("start") + F.max("min_delay").cast("bigint") * 60).alias("end"),
                  F.count(F.lit(1)).alias("records"), F.sum("min_delay").alias("minutes"))
             .withColumn("block", F.floor(F.col("start") / (block_days * DAY))))
    blocks = Window.partitionBy("route").orderBy("block")
    reach = spans.groupBy("route", "block").agg(F.max("end").alias("end")).select(
        "route", "block", F.max("end").over(blocks.rowsBetween(Window.unboundedPreceding, -1)).alias("reached"))
    within = Window.partitionBy("route", "block").orderBy("start")
    before = F.greatest("reached", F.max("end").over(within.rowsBetween(Window.unboundedPreceding, -1)))
    # The start of the episode, NULL where it began in an earlier block.
    parts = (spans.join(reach, ["route", "block"]).withColumn("before", before)
             .withColumn("opened", F.last(F.when(F.col("before").isNull() | (F.col("start") > F.col("before")), F.col("start")), True)
                         .over(within))
             .groupBy("route", "block", "opened")
             .agg(F.max("end").alias("end"), F.sum("records").alias("records"), F.sum("minutes").alias("minutes")))
    still_open = parts.groupBy("route", "block").agg(F.max("opened").alias("opened")).select(
        "route", "block", F.last("opened", True).over(blocks.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    return (parts.join(still_open, ["route", "block"]).groupBy("route", F.coalesce("opened", "earlier").alias("start"))
            .agg(F.max("end").alias("end"), F.sum("records").alias("delay_records"), F.sum("minutes").alias("logged_minutes"))
            .select("route", F.timestamp_seconds("start").alias("started_at"), F.timestamp_seconds("end").alias("ended_at"),
                    "delay_records", "logged_minutes"))


def latest_trips(runs: DataFrame) -> DataFrame:
    """``route, service_id, at, trip``: which trip on the road set out last, from second ``at`` on.

    There is a row for every second at which the answer may change: when a
    trip sets out, after one ends, and at each midnight on the way. ``trip``
    holds the trip's negated start (``late``) and its id; it is NULL if no trip
    runs then. Of trips that set out together, the least id is taken.

    Time on the road is cut into a few blocks whose sizes are powers of two,
    and only the best trip of each block is kept. A second lies in one block of
    each size, so an equality join finds its trip, however many trips the
    route has.
    """
    longest = runs.agg(F.coalesce(F.max(F.col("ends") - F.col("starts")), F.lit(0)) + 1).first()[0]
    sizes = F.explode(F.sequence(F.lit(0), F.lit(longest.bit_length() - 1)))
    trip = F.struct((-F.col("starts")).alias("late"), "trip_id").alias("trip")
    sized = runs.withColumn("size", sizes).withColumns({
        "first": F.expr("shiftright(starts + shiftleft(1L, size) - 1, size)"), "past": F.expr("shiftright(ends + 1, size)")})
    # Whole blocks from first up to past; those that a larger block covers are left to it.
    best = (sized.where("first < past").withColumn("block", F.explode(F.expr(
        "filter(array(if(first % 2 = 1, first, null), if(past % 2 = 1, past - 1, null)), b -> b IS NOT NULL)")))
        .groupBy("route", "service_id", "size", "block").agg(F.min(trip).alias("trip")))
    ended = runs.select("route", "service_id", F.explode(F.expr(
        f"transform(sequence(starts div {DAY}, ends div {DAY}), d -> if(d = starts div {DAY}, ends + 1, d * {DAY}))")).alias("at")).distinct()
    found = (ended.withColumn("size", sizes).withColumn("block", F.expr("shiftright(at, size)"))
             .join(best, ["route", "service_id", "size", "block"], "left").select("route", "service_id", "at", "trip"))
    started = runs.select("route", "service_id", F.col("starts").alias("at"), trip)
    return found.unionByName(started).groupBy("route", "service_id", "at").agg(F.min("trip").alias("trip"))


def delayed_trips(delay: DataFrame, xref: DataFrame, trips: DataFrame, spans: DataFrame,
                  stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Delay records and minutes per scheduled trip that was on the road then, and on none (NULL).

    Of a route's trips running at a record's date and time, the one that set
    out last is taken, then the least trip id. Services run as their ids say:
    'WK' on weekdays, 'SA' and 'SU' on weekend days.

    Records are summed per route, weekday and second, and then lined up with
    the changes of ``latest_trips``, so they are moved once and never
    multiplied. A route orders no more rows than its week has seconds.
    ``spans`` holds the first and last second of each trip. ``stored`` writes a
    table to shared storage and reads it back.
    """
    moments = placed_records(delay).groupBy("route", F.weekday("report_date").alias("weekday"), "second").agg(
        F.count(F.lit(1)).alias("records"), F.sum("min_delay").alias("minutes"))
    names = xref.where("matched").select(F.col("delay_route").alias("route"), F.col("gtfs_route_id").alias("route_id")).distinct()
    runs = stored(trips.where(F.col("service_id").isin("WK", "SA", "SU")).select("route_id", "service_id", "trip_id").distinct()
                  .join(names, "route_id").join(spans, "trip_id").select("route", "service_id", "trip_id", "starts", "ends"), "route-runs")
    # A trip may still run on days after that of its service.
    later_days = runs.agg(F.coalesce(F.max("ends"), F.lit(0))).first()[0] // DAY
    changes = latest_trips(runs).select("route", F.expr(f"at % {DAY}").alias("second"), F.expr(f"at div {DAY}").alias("days"),
                                        "service_id", F.struct("trip").alias("now"))
    so_far = Window.partitionBy("route").orderBy("second")

    def running(service: str, days: int) -> Column:
        change = F.when((F.col("service_id") == service) & (F.col("days") == days), F.col("now"))
        return F.last(change, True).over(so_far)["trip"]

    lined_up = moments.unionByName(changes, allowMissingColumns=True).select(
        "weekday", "records", "minutes",
        *[running(s, d).alias(f"{s}{d}") for s in ("WK", "SA", "SU") for d in range(later_days + 1)]).where("weekday IS NOT NULL")
    candidates = []
    for days in range(later_days + 1):
        service_day = F.pmod(F.col("weekday") - days, F.lit(7))
        trip = F.when(service_day < 5, F.col(f"WK{days}")).when(service_day == 5, F.col(f"SA{days}")).otherwise(F.col(f"SU{days}"))
        candidates.append(F.when(trip.isNotNull(), F.struct((trip["late"] + days * DAY).alias("late"), trip["trip_id"].alias("trip_id"))))
    return lined_up.groupBy(F.array_min(F.array(*candidates))["trip_id"].alias("trip_id")).agg(
        F.sum("records").alias("delay_records"), F.sum("minutes").alias("total_delay_minutes"))


def incident_trend(delay: DataFrame, labels: Mapping[str, str] = INCIDENT_LABELS) -> DataFrame:
    """Records and mean delay per incident and year, with incident codes given their ``labels``.

    An unknown code stays as logged, and records without an incident are a
    group of their own. ``change`` is the mean's change since the incident's
    last year with records.
    """
    label = F.coalesce(F.element_at(F.create_map(*[F.lit(v) for pair in labels.items() for v in pair]), F.col("incident")),
                       F.col("incident"))
    means = delay.where("min_delay IS NOT NULL").groupBy(label.alias("incident"), "year").agg(
        F.count(F.lit(1)).alias("delay_records"), rounded_mean(F.sum("min_delay"), F.count(F.lit(1))).alias("avg_delay_minutes"))
    last = F.lag("avg_delay_minutes").over(Window.partitionBy("incident").orderBy("year"))
    return means.withColumn("change", F.col("avg_delay_minutes") - last)
