"""Repairing a schedule feed so that every reference between its tables resolves."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.joins import bounded_broadcast


def resolved(feed: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows of a feed without repeated rows whose references all resolve, values unchanged.

    A stop time needs its stop and a kept trip, a trip its route and a stop
    time at a known stop, and a route a kept trip. All stops stay. Ids compare
    as exact text, and NULL matches nothing. Hot stops and routes are matched
    by broadcast ids while those are few, and else by joins that split them.
    """
    def ids(table: DataFrame, column: str) -> DataFrame:
        return table.select(column).where(F.col(column).isNotNull()).distinct()

    placed = feed["stop_times"].join(bounded_broadcast(ids(feed["stops"], "stop_id")), "stop_id", "left_semi")
    trips = (feed["trips"].join(bounded_broadcast(ids(feed["routes"], "route_id")), "route_id", "left_semi")
             .join(ids(placed, "trip_id"), "trip_id", "left_semi"))
    return {"routes": feed["routes"].join(ids(trips, "route_id"), "route_id", "left_semi"), "trips": trips,
            "stops": feed["stops"], "stop_times": placed.join(ids(trips, "trip_id"), "trip_id", "left_semi")}
