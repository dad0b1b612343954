"""Catalog jobs over the saved catalog documents of a folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from farebox.sources import catalog
from farebox.sources.tables import read_catalog


def catalog_resources(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_resources(read_catalog(spark, folder))


def pick_gtfs_archive(spark: SparkSession, folder: str,
                      package: str = catalog.GTFS_PACKAGE) -> DataFrame:
    return catalog.pick_gtfs_archive(read_catalog(spark, folder), package)


def pick_delay_resources(spark: SparkSession, folder: str,
                         years: Iterable[int] = catalog.FULL_YEARS) -> DataFrame:
    return catalog.pick_delay_resources(read_catalog(spark, folder), years)


def ingest_plan(spark: SparkSession, folder: str,
                years: Iterable[int] = catalog.FULL_YEARS) -> DataFrame:
    return catalog.ingest_plan(read_catalog(spark, folder), years)


def landing_paths(spark: SparkSession, folder: str,
                  years: Iterable[int] = catalog.FULL_YEARS) -> DataFrame:
    return catalog.landing_paths(catalog.ingest_plan(read_catalog(spark, folder), years))


# Reference SQL (DuckDB) over the raw tables registered as views under their
# names, for the default parameters.

RESOURCES_SQL = """
WITH resources AS (
    SELECT package_name, CAST(pos AS INTEGER) AS position, r.id AS resource_id, r.name AS name,
           r.format AS format, r.url AS url, r.last_modified AS last_modified
    FROM (SELECT package_name, unnest(resources) AS r, unnest(range(len(resources))) AS pos
          FROM catalog_packages)),
archive AS (
    SELECT position, resource_id, name, format, url, last_modified FROM resources
    WHERE package_name = 'metro-routes-and-schedules' AND upper(format) = 'ZIP'
    ORDER BY position LIMIT 1),
dated AS (
    SELECT *, CASE WHEN regexp_full_match(name, 'metro-bus-delay-log-[0-9]{4}', 'i')
                        THEN CAST(right(name, 4) AS INTEGER)
                   WHEN name = 'metro-bus-delay-log-ytd' THEN 2025 END AS year
    FROM resources WHERE package_name = 'metro-bus-delay-log'),
picked AS (
    SELECT year, position, resource_id, name, format, url, last_modified FROM dated
    WHERE year BETWEEN 2014 AND 2025
    QUALIFY row_number() OVER (PARTITION BY year ORDER BY position DESC) = 1),
plan AS (
    SELECT 0 AS seq, 'gtfs' AS dataset, CAST(NULL AS INTEGER) AS year, resource_id, name, format, url,
           last_modified FROM archive
    UNION ALL
    SELECT CAST(row_number() OVER (ORDER BY year) AS INTEGER), 'delay', year, resource_id, name, format,
           url, last_modified FROM picked)
"""

CATALOG_RESOURCES_SQL = RESOURCES_SQL + "SELECT * FROM resources"
PICK_GTFS_ARCHIVE_SQL = RESOURCES_SQL + "SELECT * FROM archive"
PICK_DELAY_RESOURCES_SQL = RESOURCES_SQL + "SELECT * FROM picked"
INGEST_PLAN_SQL = RESOURCES_SQL + "SELECT CAST(seq AS INTEGER) AS seq, * EXCLUDE (seq) FROM plan"
LANDING_PATHS_SQL = RESOURCES_SQL + """
SELECT CAST(seq AS INTEGER) AS seq,
       CASE WHEN dataset = 'gtfs' THEN 'data/raw/gtfs.zip'
            ELSE 'data/raw/delay_' || year || '.' || coalesce(nullif(lower(format), ''), 'bin') END AS path,
       coalesce(upper(format), '') AS manifest_format
FROM plan
"""
