"""Catalog documents: resources, the resources chosen for a load, and where they land.

A catalog package document lists downloadable resources in order. The jobs
here turn that list into rows and pick what to land: the schedule archive
(the first ZIP) and one delay file per year (the last resource whose name
gives that year). Everything is a DataFrame job; the only values the driver
holds are the parameters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Default load parameters: the two packages the pipeline ingests, the rolling
# (year-to-date) delay file, and the years of a full load.
GTFS_PACKAGE = "metro-routes-and-schedules"
DELAY_PACKAGE = "metro-bus-delay-log"
ROLLING_NAME = "metro-bus-delay-log-ytd"
ROLLING_YEAR = 2025
FULL_YEARS = list(range(2014, 2026))
SAMPLE_YEARS = [2024]

# Landing folder of raw files, relative to the project root.
RAW_DIR = "data/raw"

RESOURCE_COLUMNS = ["resource_id", "name", "format", "url", "last_modified"]


def catalog_resources(packages: DataFrame) -> DataFrame:
    """One row per resource of every package, with its 0-based list position."""
    exploded = packages.select("package_name", F.posexplode("resources").alias("position", "r"))
    return exploded.select(
        "package_name",
        F.col("position").cast("int").alias("position"),
        F.col("r.id").alias("resource_id"),
        F.col("r.name").alias("name"),
        F.col("r.format").alias("format"),
        F.col("r.url").alias("url"),
        F.col("r.last_modified").alias("last_modified"),
    )


def _resource_struct() -> Column:
    return F.struct("position", *RESOURCE_COLUMNS)


def pick_gtfs_archive(packages: DataFrame, package: str = GTFS_PACKAGE) -> DataFrame:
    """The first resource of ``package`` whose format is ZIP in any case.

    Always one row; evaluating it fails the job when no resource qualifies or
    the package is absent.
    """
    resources = catalog_resources(packages).where(
        (F.col("package_name") == package) & (F.upper(F.col("format")) == "ZIP"))
    picked = resources.agg(F.count(F.lit(1)).alias("n"),
                           F.min_by(_resource_struct(), F.col("position")).alias("r"))
    missing = F.raise_error(F.lit(f"no ZIP resource in catalog package '{package}'"))
    return picked.select(
        F.when(F.col("n") > 0, F.col("r")).otherwise(missing.cast(picked.schema["r"].dataType))
        .alias("r")
    ).select("r.*")


def resource_year(name: Column, package: str = DELAY_PACKAGE,
                  rolling_name: str = ROLLING_NAME, rolling_year: int = ROLLING_YEAR) -> Column:
    """Year a resource name stands for, or NULL.

    A yearly name is the package slug, a hyphen and four digits, matched over
    the whole name ignoring case; the rolling name must match exactly.
    """
    pattern = r"(?i)^\Q" + package + r"\E-([0-9]{4})\z"
    yearly = F.when(name.rlike(pattern), F.regexp_extract(name, pattern, 1).cast("int"))
    return F.when(yearly.isNotNull(), yearly).when(name == F.lit(rolling_name), F.lit(rolling_year))


def pick_delay_resources(packages: DataFrame, years: Iterable[int] = FULL_YEARS,
                         package: str = DELAY_PACKAGE, rolling_name: str = ROLLING_NAME,
                         rolling_year: int = ROLLING_YEAR) -> DataFrame:
    """One resource per requested year: the last in list order whose name gives it."""
    years = sorted(set(int(y) for y in years))
    resources = catalog_resources(packages).where(F.col("package_name") == package)
    dated = resources.withColumn(
        "year", resource_year(F.col("name"), package, rolling_name, rolling_year))
    chosen = (dated.where(F.col("year").isin(years))
              .groupBy("year")
              .agg(F.max_by(_resource_struct(), F.col("position")).alias("r")))
    return chosen.select(F.col("year").cast("int").alias("year"), "r.*")


def ingest_plan(packages: DataFrame, years: Iterable[int] = FULL_YEARS,
                gtfs_package: str = GTFS_PACKAGE, delay_package: str = DELAY_PACKAGE,
                rolling_name: str = ROLLING_NAME) -> DataFrame:
    """The archive first (seq 0, no year), then one delay resource per year, in year order."""
    archive = pick_gtfs_archive(packages, gtfs_package).select(
        F.lit(0).alias("seq"), F.lit("gtfs").alias("dataset"),
        F.lit(None).cast("int").alias("year"), *RESOURCE_COLUMNS)
    # The window runs over at most one row per requested year.
    by_year = Window.orderBy("year")
    delay = pick_delay_resources(packages, years, delay_package, rolling_name).select(
        F.row_number().over(by_year).alias("seq"), F.lit("delay").alias("dataset"),
        "year", *RESOURCE_COLUMNS)
    return archive.unionByName(delay).select(
        F.col("seq").cast("int").alias("seq"), "dataset", "year", *RESOURCE_COLUMNS)


def landing_paths(plan: DataFrame, raw_dir: str = RAW_DIR) -> DataFrame:
    """Landing path and recorded format of each planned resource."""
    fmt = F.col("format")
    ext = F.coalesce(F.nullif(F.lower(fmt), F.lit("")), F.lit("bin"))
    path = F.when(F.col("dataset") == "gtfs", F.lit(f"{raw_dir}/gtfs.zip")).otherwise(
        F.concat(F.lit(f"{raw_dir}/delay_"), F.col("year").cast("string"), F.lit("."), ext))
    return plan.select("seq", path.alias("path"),
                       F.coalesce(F.upper(fmt), F.lit("")).alias("manifest_format"))
