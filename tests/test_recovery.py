"""Lakehouses that sessions leave and reopen, and clearing what no table uses."""

from __future__ import annotations

import os
import uuid

import pytest
from test_lakehouse import bronze_rows, year_counts

from farebox.plans import stages
from farebox.plans.lakehouse import Lakehouse


def named(spark, root, kind=Lakehouse):
    """A lakehouse whose databases the catalog does not know yet, as in a new session."""
    return kind(spark, str(root), prefix=f"n{uuid.uuid4().hex[:8]}_")


@pytest.mark.parametrize("stop_at", ["bronze.routes", "bronze.delay"])
def test_new_session_reads_a_publication_that_stopped_midway(spark, tmp_path, stop_at):
    class Stopping(Lakehouse):
        stop = False

        def _mirror(self, name, entry, held):
            if self.stop and name == stop_at:
                raise InterruptedError(name)
            super()._mirror(name, entry, held)

    first = named(spark, tmp_path, Stopping)
    first.create_layers()
    routes = first.stage("bronze", "routes", spark.createDataFrame([("new",)], "route_id string"))
    years = first.stage_partitions("bronze", "delay", bronze_rows(spark), "_year", [2019, 2024, 2025])
    first.stop = True
    with pytest.raises(InterruptedError):
        first.publish(routes, years)
    for lake in (named(spark, tmp_path), Lakehouse(spark, str(tmp_path), prefix=first.prefix)):
        assert [r.route_id for r in lake.table("bronze", "routes").collect()] == ["new"]
        assert year_counts(lake) == {2019: 3, 2024: 3, 2025: 2}
        lake.write("gold", "avg_delay", spark.range(2))
        lake.reset()
        assert lake.row_counts().agg({"rows": "sum"}).first()[0] == 0
        lake.publish(lake.stage("bronze", "routes", spark.createDataFrame([("new",)], "route_id string")),
                     lake.stage_partitions("bronze", "delay", bronze_rows(spark), "_year"))


def test_temporary_views_are_no_tables(spark, tmp_path):
    lake = named(spark, tmp_path)
    lake.create_layers()
    spark.range(3).createOrReplaceTempView("passing_by")
    try:
        assert lake.row_counts().count() == 6
        lake.reset()
        assert lake.row_counts().count() == 6
    finally:
        spark.catalog.dropTempView("passing_by")


def test_only_unused_folders_of_this_process_are_removed(spark, tmp_path):
    lake = named(spark, tmp_path)
    stages.delay_year_replace(lake, bronze_rows(spark), [2019, 2024, 2025])
    stages.delay_year_replace(lake, bronze_rows(spark).where("_year = 2024"), [2024])
    for value in range(3):
        lake.write("gold", "avg_delay", spark.range(value))
    foreign = tmp_path / "gold" / "avg_delay" / "v-of-another-process"
    foreign.mkdir()
    assert lake.clear_unused() == []  # all younger than a week
    unused = set(lake.unused_folders())
    assert set(lake.clear_unused(min_age_seconds=0)) == unused - {str(foreign)}
    assert foreign.is_dir() and lake.clear_unused(min_age_seconds=0) == []
    assert len(os.listdir(tmp_path / "gold" / "avg_delay")) == 2 and len(os.listdir(tmp_path / "versions")) == 1
    again = named(spark, tmp_path)
    assert again.table("gold", "avg_delay").count() == 2
    # The load of 2019 and 2025 stays whole, since its folder also holds these years.
    assert year_counts(again) == {2019: 3, 2024: 3, 2025: 2}
