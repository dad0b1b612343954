"""Delay results over silver delay records.

All means are over records (not over years or route means) and rounded
exactly from integer sums and counts. Every grouping uses Spark's partial
aggregation, so a heavy route (one route logs about a tenth of all lines)
is summed map-side and only one row per group and map task is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farebox.functions import rounded_mean


def has_delay() -> Column:
    return F.col("min_delay").isNotNull()


def has_route() -> Column:
    return F.col("route").isNotNull()


def has_date() -> Column:
    return F.col("report_date").isNotNull()


def delay_sums(delay: DataFrame, *keys: str) -> DataFrame:
    """Per route (NULL included) and ``keys``: sum and number of delay values.

    One row stands for all records of a route, so results can be merged from
    the sums of parts and only changed parts are read again.
    """
    return delay.groupBy("route", *keys).agg(
        F.sum("min_delay").cast("bigint").alias("minutes"), F.count("min_delay").alias("records"))


def avg_from_sums(sums: DataFrame, *keys: str) -> DataFrame:
    """Mean delay and records per ``keys`` from ``delay_sums``, as from the records themselves."""
    agg = sums.groupBy(*keys).agg(F.sum("minutes").alias("s"), F.coalesce(F.sum("records"), F.lit(0)).alias("n"))
    return agg.select(*keys, rounded_mean(F.col("s"), F.col("n")).alias("avg_delay_minutes"),
                      F.col("n").cast("bigint").alias("delay_records"))


def avg_by_route_from_sums(sums: DataFrame) -> DataFrame:
    """``avg_delay_by_route`` from ``delay_sums``."""
    return (avg_from_sums(sums.where(has_route()), "route").where("delay_records > 0")
            .orderBy(F.desc("avg_delay_minutes"), "route"))


def _delay_stats(df: DataFrame, *keys: str, with_total: bool = False) -> DataFrame:
    agg = df.groupBy(*keys).agg(F.sum("min_delay").alias("s"), F.count(F.lit(1)).alias("n"))
    cols = [*keys, rounded_mean(F.col("s"), F.col("n")).alias("avg_delay_minutes"),
            F.col("n").cast("bigint").alias("delay_records")]
    if with_total:
        cols.append(F.col("s").cast("bigint").alias("total_delay_minutes"))
    return agg.select(*cols)


def avg_delay(delay: DataFrame) -> DataFrame:
    """One row: mean delay over records with a delay value, NULL routes included."""
    return _delay_stats(delay.where(has_delay()))


def avg_delay_by_route(delay: DataFrame) -> DataFrame:
    """Per delay route: mean delay and records, highest mean first."""
    return (_delay_stats(delay.where(has_delay() & has_route()), "route")
            .orderBy(F.desc("avg_delay_minutes"), "route"))


def least_reliable_routes(by_route: DataFrame, min_records: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` routes with highest mean delay among those with enough records."""
    return (by_route.where(F.col("delay_records") >= min_records)
            .orderBy(F.desc("avg_delay_minutes"), "route")
            .limit(k)
            .select("route", "avg_delay_minutes", "delay_records"))


def avg_delay_by_year(delay: DataFrame) -> DataFrame:
    """Per loaded year (the file's year): mean, records and total minutes."""
    return _delay_stats(delay.where(has_delay()), "year", with_total=True)


def avg_delay_by_route_year(delay: DataFrame) -> DataFrame:
    """Per (route, year): mean delay and records, to follow a route over time."""
    return _delay_stats(delay.where(has_delay() & has_route()), "route", "year")


def avg_delay_by_incident(delay: DataFrame) -> DataFrame:
    """Per incident label as logged (NULL its own group): mean, records, total."""
    return _delay_stats(delay.where(has_delay()), "incident", with_total=True)


def avg_delay_by_weekday(delay: DataFrame) -> DataFrame:
    """Per ISO weekday (1 Monday .. 7 Sunday) of the report date."""
    dated = delay.where(has_delay() & has_date()).withColumn(
        "weekday", (F.weekday("report_date") + 1).cast("int"))
    return _delay_stats(dated, "weekday")


def avg_delay_by_month(delay: DataFrame) -> DataFrame:
    """Monthly series keyed by the first day of the report date's month."""
    dated = delay.where(has_delay() & has_date()).withColumn(
        "month", F.trunc("report_date", "month"))
    return _delay_stats(dated, "month", with_total=True).select(
        "month", "avg_delay_minutes", "delay_records", "total_delay_minutes")


def worst_delay_days(delay: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` report dates with most total delay minutes."""
    per_day = (delay.where(has_delay() & has_date()).groupBy("report_date")
               .agg(F.sum("min_delay").cast("bigint").alias("total_delay_minutes"),
                    F.count(F.lit(1)).cast("bigint").alias("delay_records")))
    return per_day.orderBy(F.desc("total_delay_minutes"), "report_date").limit(k)


def delay_quantiles_by_route(delay: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of delay per route.

    ``percentile_approx`` keeps a mergeable quantile summary per route, so the
    heavy route is summarized map-side; its rank error is at most n/accuracy.
    """
    q = F.percentile_approx("min_delay", [0.5, 0.9], accuracy)
    per_route = (delay.where(has_delay() & has_route()).groupBy("route")
                 .agg(F.count(F.lit(1)).alias("n"), q.alias("q")))
    return per_route.select(
        "route", F.col("n").cast("bigint").alias("delay_records"),
        F.col("q")[0].cast("int").alias("median_delay"),
        F.col("q")[1].cast("int").alias("p90_delay"))


def approx_delay_routes_by_year(delay: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct routes per year, with exact record counts."""
    per_year = delay.groupBy("year").agg(
        F.approx_count_distinct("route", rsd).alias("approx"),
        F.count("route").alias("routed"),
        F.count(F.lit(1)).alias("n"))
    return per_year.where(F.col("routed") > 0).select(
        F.col("year").cast("int").alias("year"),
        F.col("approx").cast("double").alias("approx_routes"),
        F.col("n").cast("bigint").alias("delay_records"))


def late_delay_records(delay: DataFrame) -> DataFrame:
    """Records whose report date's calendar year differs from their file's year."""
    dated = delay.where(has_date()).withColumn("report_year", F.year("report_date").cast("int"))
    late = dated.where(F.col("report_year") != F.col("year"))
    return late.groupBy("year", "report_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"))


def delay_routes(delay: DataFrame) -> DataFrame:
    """Distinct non-NULL route numbers, compared as exact text."""
    return delay.select("route").where(has_route()).distinct()


def least_reliable_routes_by_year(route_year: DataFrame, min_records: int = 50,
                                  k: int = 3) -> DataFrame:
    """Per year, the ``k`` routes with the highest mean delay among those with enough records.

    The window runs over the per-(route, year) aggregate, one row per route
    and year, never over delay records.
    """
    ranked = Window.partitionBy("year").orderBy(F.desc("avg_delay_minutes"), "route")
    return (route_year.where(F.col("delay_records") >= min_records)
            .withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= k)
            .select("year", F.col("rank").cast("int").alias("rank"), "route",
                    "avg_delay_minutes", "delay_records"))
