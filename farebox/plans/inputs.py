"""Reading the raw tables of a folder as bronze-shaped and silver DataFrames."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import strict_int
from farebox.operators import silver
from farebox.operators.lineage import delay_lineage
from farebox.plans.lakehouse import Lakehouse
from farebox.session import shared_folder
from farebox.sources.catalog import FULL_YEARS
from farebox.sources.tables import read_catalog, read_delay_files, read_delay_lines, read_gtfs


def bronze_gtfs(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_gtfs(spark, folder, table)


def silver_routes(spark: SparkSession, folder: str) -> DataFrame:
    return silver.clean_routes(read_gtfs(spark, folder, "routes"))


def silver_trips(spark: SparkSession, folder: str) -> DataFrame:
    return silver.clean_trips(read_gtfs(spark, folder, "trips"))


def silver_stop_times(spark: SparkSession, folder: str) -> DataFrame:
    return silver.clean_stop_times(read_gtfs(spark, folder, "stop_times"))


def timed_stop_times(spark: SparkSession, folder: str) -> DataFrame:
    """Raw stop times, clock texts and door types included, with the integer sequence of silver."""
    return read_gtfs(spark, folder, "stop_times").withColumn(
        "stop_sequence", strict_int(F.col("stop_sequence"), "stop_times.stop_sequence"))


def bronze_delay(spark: SparkSession, folder: str,
                 years: Iterable[int] = FULL_YEARS) -> DataFrame:
    """Bronze delay rows of the chosen file per year, from the landed lines."""
    return delay_lineage(read_delay_lines(spark, folder), read_delay_files(spark, folder),
                         read_catalog(spark, folder), years)


def silver_delay(spark: SparkSession, folder: str,
                 years: Iterable[int] = FULL_YEARS) -> DataFrame:
    return silver.clean_delay(bronze_delay(spark, folder, years))


def output_root(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job's tables, under the session's shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back, so that nothing before it runs again."""
    path = output_root(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_lakehouse(spark: SparkSession, label: str, with_bronze: bool = False) -> Lakehouse:
    """A new lakehouse with its own databases, for one job run.

    ``with_bronze`` also creates the empty bronze tables, as a bronze load does.
    """
    root = output_root(spark, label)
    lake = Lakehouse(spark, root, prefix=f"fb{uuid.uuid4().hex[:10]}_")
    if with_bronze:
        lake.create_layers()
    else:
        lake.create_databases()
    return lake
