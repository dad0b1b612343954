"""Resource choice from catalog documents (package documents made up for the tests)."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from farebox.sources import catalog
from farebox.sources.tables import CATALOG_SCHEMA


def packages(spark, docs):
    rows = [(name, name, None, [dict(zip(["id", "name", "format", "url", "last_modified"], r))
                                for r in resources]) for name, resources in docs.items()]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


DOCS = {
    "feed": [("a", "readme", "PDF", "u/a", None), ("b", "full", "zip", "u/b", "t1"),
             ("c", "lite", "ZIP", "u/c", "t2")],
    "delays": [("d1", "delays-2019", "XLSX", "u/d1", None), ("d2", "DELAYS-2019", "XLSX", "u/d2", None),
               ("d3", "delays-2019-summary", "CSV", "u/d3", None), ("d4", "delays-2013", "XLSX", "u/d4", None),
               ("d5", "delays-ytd", "CSV", "u/d5", None), ("d6", "Delays-YTD", "CSV", "u/d6", None),
               ("d7", "delays-2024", "", "u/d7", None), ("d8", None, "XLSX", "u/d8", None)],
}


def test_first_zip_is_the_archive(spark):
    row = catalog.pick_gtfs_archive(packages(spark, DOCS), "feed").collect()[0]
    assert (row.position, row.resource_id) == (1, "b")


def test_no_archive_fails(spark):
    with pytest.raises(PySparkException):
        catalog.pick_gtfs_archive(packages(spark, DOCS), "delays").collect()
    with pytest.raises(PySparkException):
        catalog.pick_gtfs_archive(packages(spark, DOCS), "absent").collect()


def test_last_resource_per_year_and_exact_rolling_name(spark):
    rows = catalog.pick_delay_resources(packages(spark, DOCS), [2019, 2020, 2024, 2025],
                                        package="delays", rolling_name="delays-ytd").collect()
    assert {r.year: r.resource_id for r in rows} == {2019: "d2", 2024: "d7", 2025: "d5"}


def test_plan_and_landing_paths(spark):
    plan = catalog.ingest_plan(packages(spark, DOCS), [2025, 2019, 2024], gtfs_package="feed",
                               delay_package="delays", rolling_name="delays-ytd")
    paths = {r.seq: (r.path, r.manifest_format) for r in catalog.landing_paths(plan).collect()}
    assert paths == {0: ("data/raw/gtfs.zip", "ZIP"), 1: ("data/raw/delay_2019.xlsx", "XLSX"),
                     2: ("data/raw/delay_2024.bin", ""), 3: ("data/raw/delay_2025.csv", "CSV")}
