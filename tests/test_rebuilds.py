"""Rebuilding tables with other bucket counts, reloading changed files, and values that casts reject."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from farebox.functions.casts import date_cast_ok, int_cast_ok
from farebox.operators.joins import bounded_broadcast
from farebox.plans.lakehouse import Lakehouse


def test_bucket_counts_may_change_between_builds(spark, tmp_path):
    rows = spark.range(4000).select((F.col("id") % 500).cast("string").alias("trip_id"), "id")
    prefix = f"rb{uuid.uuid4().hex[:8]}_"
    for buckets in (4, 8, 2, 0, 4):
        lake = Lakehouse(spark, str(tmp_path), prefix=prefix, trip_buckets=buckets)
        lake.create_databases()
        lake.write("silver", "trips", rows, bucket_by="trip_id")
        counts = lake.table("silver", "trips").groupBy("trip_id").count().collect()
        assert len(counts) == 500 and {r["count"] for r in counts} == {8}


def test_side_table_follows_a_replaced_file(spark, tmp_path):
    path = str(tmp_path / "side")
    for size in (3, 50):
        spark.range(size).write.mode("overwrite").parquet(path)
        side = bounded_broadcast(spark.read.parquet(path))
        assert spark.range(100).join(side, "id").count() == size


@pytest.mark.parametrize("value", ["12\n", "1 2", "2024-01-02\n"])
def test_line_breaks_fail_casts(spark, value):
    row = spark.range(1).select(int_cast_ok(F.lit(value)).alias("i"), date_cast_ok(F.lit(value)).alias("d")).first()
    assert not row.i and not row.d


def test_clock_fields_are_bounded(spark):
    row = spark.range(1).select(date_cast_ok(F.lit("2024-01-02 99:99:99")).alias("bad"),
                                date_cast_ok(F.lit("2024-01-02T23:59:59")).alias("good")).first()
    assert row.good and not row.bad
