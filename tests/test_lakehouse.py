"""Stage-then-publish tables: year replace, all-or-nothing loads, failed casts."""

from __future__ import annotations

import uuid

import golden
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from farebox.operators.delay_headers import conform_lines
from farebox.operators.lineage import stamp_lineage
from farebox.plans import stages
from farebox.plans.lakehouse import Lakehouse
from farebox.sources.tables import GTFS_COLUMNS


@pytest.fixture()
def lake(spark, tmp_path):
    lh = Lakehouse(spark, str(tmp_path / "lake"), prefix=f"t{uuid.uuid4().hex[:8]}_")
    lh.create_layers()
    return lh


def bronze_rows(spark, files=None, years=None):
    return stamp_lineage(conform_lines(golden.lines_df(spark, files)), golden.chosen_df(spark, years))


def year_counts(lake):
    return {r.year: r.rows for r in lake.delay_year_counts().collect()}


def test_year_replace_keeps_other_years(spark, lake):
    stages.delay_year_replace(lake, bronze_rows(spark), [2019, 2024, 2025])
    before = {r.line for r in lake.table("bronze", "delay").where("_year <> 2024")
              .select(F.to_json(F.struct("*")).alias("line")).collect()}
    corrected = {2: golden.DELAY_FILES[2][:2]}
    out = stages.delay_year_replace(lake, bronze_rows(spark, corrected, {2: 2024}), [2024])
    assert [tuple(r) for r in out.collect()] == [(2024, 1)]
    after = {r.line for r in lake.table("bronze", "delay").where("_year <> 2024")
             .select(F.to_json(F.struct("*")).alias("line")).collect()}
    assert before == after
    assert year_counts(lake) == {2019: 3, 2024: 1, 2025: 2}
    stages.delay_year_replace(lake, bronze_rows(spark, corrected, {2: 2024}), [2024])
    assert year_counts(lake) == {2019: 3, 2024: 1, 2025: 2}


def test_header_only_file_empties_its_year(spark, lake):
    stages.delay_year_replace(lake, bronze_rows(spark), [2019, 2024, 2025])
    header_only = {2: golden.DELAY_FILES[2][:1]}
    out = stages.delay_year_replace(lake, bronze_rows(spark, header_only, {2: 2024}), [2024])
    assert [tuple(r) for r in out.collect()] == [(2024, 0)]
    assert year_counts(lake) == {2019: 3, 2025: 2}


def test_year_filter_prunes_partitions(spark, lake):
    stages.delay_year_replace(lake, bronze_rows(spark), [2019, 2024, 2025])
    plan = lake.table("bronze", "delay").where("_year = 2024")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_year" in plan and "= 2024)" in plan


def write_feed(folder, routes_text: str):
    texts = {
        "routes": routes_text,
        "trips": ",".join(GTFS_COLUMNS["trips"]) + "\nr1,wk,t1,,,0,,,,\n",
        "stops": ",".join(GTFS_COLUMNS["stops"]) + "\ns1,1,Quay,,1,2,,,,,,\n",
        "stop_times": ",".join(GTFS_COLUMNS["stop_times"]) + "\nt1,08:00:00,08:00:00,s1,1,,,,\n",
    }
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in texts.items():
        (folder / f"{name}.txt").write_text(text, encoding="utf-8")


ROUTES_HEADER = ",".join(GTFS_COLUMNS["routes"])


def test_failed_cast_keeps_old_silver_table(spark, lake):
    sources = {"routes": golden.routes(spark), "trips": golden.trips(spark),
               "stops": golden.stops(spark), "stop_times": golden.stop_times(spark)}
    stages.gtfs_snapshot_load(lake, sources)
    stages.delay_year_replace(lake, bronze_rows(spark), [2019, 2024, 2025])
    stages.silver_stage(lake)
    assert lake.table("silver", "delay").count() == 8
    bad = {3: golden.DELAY_FILES[3] + ["2025-01-02,7,x,y,z,w,10.0,1,N,1,n"]}
    stages.delay_year_replace(lake, bronze_rows(spark, bad, {3: 2025}), [2025])
    with pytest.raises((PySparkException, Py4JJavaError)):
        stages.silver_stage(lake)
    assert lake.table("silver", "delay").count() == 8
    assert lake.table("silver", "routes").count() == 5


def test_empty_inputs_give_one_null_row(spark, lake):
    empty = golden.stop_times(spark).limit(0)
    sources = {"routes": golden.routes(spark).limit(0), "trips": golden.trips(spark).limit(0),
               "stops": golden.stops(spark).limit(0), "stop_times": empty}
    stages.gtfs_snapshot_load(lake, sources)
    stages.silver_stage(lake)
    stages.gold_stage(lake)
    assert [tuple(r) for r in lake.table("gold", "avg_stops_per_route").collect()] == [(None, 0)]
    assert [tuple(r) for r in lake.table("gold", "avg_delay").collect()] == [(None, 0)]


def test_silver_stop_times_are_bucketed_so_gold_does_not_shuffle_them(spark, lake):
    from farebox.operators import schedule

    sources = {"routes": golden.routes(spark), "trips": golden.trips(spark),
               "stops": golden.stops(spark), "stop_times": golden.stop_times(spark)}
    stages.gtfs_snapshot_load(lake, sources)
    stages.delay_year_replace(lake, bronze_rows(spark), [2019, 2024, 2025])
    stages.silver_stage(lake)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = schedule.stops_per_route(lake.table("silver", "routes"), lake.table("silver", "trips"),
                                      lake.table("silver", "stop_times"))
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert {r.route_id: r.stop_count for r in df.collect()} == {"r1": 4, "r2": 3, "r3": 0}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scan = [line for line in plan.splitlines() if "silver.stop_times" in line][0]
    assert "Bucketed: true" in scan
    assert "Exchange hashpartitioning(trip_id" not in plan.split("silver.stop_times")[0].split(
        "SortMergeJoin")[-1]


def test_reset_drops_every_table_and_recreates_empty_bronze(spark, lake):
    stages.delay_year_replace(lake, bronze_rows(spark), [2019, 2024, 2025])
    lake.write("gold", "avg_delay", spark.range(3))
    lake.reset()
    assert lake.tables("gold") == [] and lake.tables("silver") == []
    assert lake.tables("bronze") == ["delay", "ingestion_log", "routes", "stop_times", "stops", "trips"]
    assert lake.table("bronze", "delay").count() == 0


def test_loading_the_snapshot_twice_equals_loading_it_once(spark, lake):
    sources = {"routes": golden.routes(spark), "trips": golden.trips(spark),
               "stops": golden.stops(spark), "stop_times": golden.stop_times(spark)}
    first = sorted(map(tuple, stages.gtfs_snapshot_load(lake, sources).collect()))
    tables = {t: sorted(map(tuple, lake.table("bronze", t).drop("_ingested_at").collect()))
              for t in sources}
    second = sorted(map(tuple, stages.gtfs_snapshot_load(lake, sources).collect()))
    assert first == second == [("routes", 5), ("stop_times", 11), ("stops", 1), ("trips", 8)]
    for t in sources:
        assert sorted(map(tuple, lake.table("bronze", t).drop("_ingested_at").collect())) == tables[t]
