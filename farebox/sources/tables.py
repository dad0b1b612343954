"""Raw input tables and their fixed schemas.

The raw inputs of the lakehouse are stored as Parquet tables in one folder:

* ``gtfs_routes``, ``gtfs_trips``, ``gtfs_stops``, ``gtfs_stop_times`` - the
  schedule feed's text files, every column text exactly as in the feed;
* ``delay_lines`` - every line of every landed delay file, as a list of cells;
* ``delay_files`` - which catalog resource each landed delay file came from;
* ``catalog_packages`` - saved catalog documents, one per package.

GTFS columns bind by position, so the column lists below are the file layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column order of each GTFS text file; every column is nullable text.
GTFS_COLUMNS = {
    "routes": ["route_id", "agency_id", "route_short_name", "route_long_name", "route_desc",
               "route_type", "route_url", "route_color", "route_text_color"],
    "trips": ["route_id", "service_id", "trip_id", "trip_headsign", "trip_short_name",
              "direction_id", "block_id", "shape_id", "wheelchair_accessible", "bikes_allowed"],
    "stops": ["stop_id", "stop_code", "stop_name", "stop_desc", "stop_lat", "stop_lon", "zone_id",
              "stop_url", "location_type", "parent_station", "stop_timezone", "wheelchair_boarding"],
    "stop_times": ["trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence",
                   "stop_headsign", "pickup_type", "drop_off_type", "shape_dist_traveled"],
}

# The feed file name of each GTFS table.
GTFS_FILES = {name: f"{name}.txt" for name in GTFS_COLUMNS}

GTFS_TABLE_ORDER = ["routes", "trips", "stops", "stop_times"]


def gtfs_schema(table: str) -> T.StructType:
    """All-text schema of one GTFS file, in file column order."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in GTFS_COLUMNS[table]])


RESOURCE_TYPE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("last_modified", T.StringType()),
])

CATALOG_SCHEMA = T.StructType([
    T.StructField("package_name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("resources", T.ArrayType(RESOURCE_TYPE)),
])

DELAY_LINES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the raw table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_gtfs(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw GTFS table (``routes``, ``trips``, ``stops`` or ``stop_times``)."""
    return read_table(spark, folder, f"gtfs_{table}").select(*GTFS_COLUMNS[table])


def read_delay_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "delay_lines").select("file_id", "line_no", "cells")


def read_delay_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "delay_files").select("file_id", "resource_id", "landed_at")


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_packages")
