"""Side tables beyond their size bound take the shuffle path and give the same rows."""

from __future__ import annotations

import golden

from farebox.operators import delay_headers, joins
from farebox.operators.delay_headers import conform_lines


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bounded_broadcast_falls_back_beyond_the_bound(spark):
    small = spark.range(10)
    assert joins.bounded_broadcast(small, max_rows=5) is not None
    big = spark.range(100).withColumnRenamed("id", "k")
    hinted = spark.range(1000).withColumnRenamed("id", "k").join(
        joins.bounded_broadcast(big, max_rows=5), "k")
    assert hinted.count() == 100
    assert joins.collect_small(big, max_rows=5) is None
    assert joins.collect_small(big, max_rows=500).count() == 100


def test_headers_beyond_the_pushed_key_bound(spark, monkeypatch):
    lines = golden.lines_df(spark)
    expected = sorted(map(tuple, conform_lines(lines).collect()))
    monkeypatch.setattr(delay_headers, "PUSHED_HEADER_KEYS", 1)
    headers, collected = delay_headers.file_headers_bounded(lines)
    assert not collected
    assert sorted(r.file_id for r in headers.collect()) == [1, 2, 3]
    assert sorted(map(tuple, conform_lines(lines).collect())) == expected


def test_local_table_keeps_types_and_nulls(spark):
    schema = "file_id long, name string, cells array<string>"
    from pyspark.sql import types as T
    struct = T._parse_datatype_string(schema)
    rows = [(1, None, ["a", None, 'é,"q"']), (2, "x", [])]
    got = joins.local_table(spark, rows, struct).collect()
    assert [tuple(r) for r in got] == [(1, None, ["a", None, 'é,"q"']), (2, "x", [])]
