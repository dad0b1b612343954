"""Test helpers: the test-data folder, DuckDB views over it, and row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import sys
from pathlib import Path

import duckdb

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

TABLES = ["gtfs_routes", "gtfs_trips", "gtfs_stops", "gtfs_stop_times", "delay_lines",
          "delay_files", "catalog_packages"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def make_spark(tmp_path_factory):
    """A local session with its checkpoint and warehouse folders under pytest's temp folder."""
    from farebox.session import build_session

    checkpoints = tmp_path_factory.mktemp("checkpoints")
    warehouse = tmp_path_factory.mktemp("warehouse")
    return build_session(master="local[*]", shuffle_partitions=8,
                         checkpoint_dir=str(checkpoints),
                         extra_conf={"spark.sql.warehouse.dir": str(warehouse)})


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value):
    if isinstance(value, decimal.Decimal):
        return ("dec", str(value.quantize(decimal.Decimal(1).scaleb(value.as_tuple().exponent))))
    if isinstance(value, float):
        return ("num", round(value, 6))
    if isinstance(value, dt.datetime):
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, (list, tuple)):
        return ("list", tuple(normalize(v) for v in value))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", value)
    return ("v", value)


def rows_of(values) -> list[tuple]:
    return [tuple(normalize(v) for v in row) for row in values]


def assert_same_rows(spark_df, sql: str, folder: str, ordered: bool = False) -> None:
    got = rows_of([tuple(r) for r in spark_df.collect()])
    con = duck(folder)
    try:
        cur = con.execute(sql)
        want = rows_of(cur.fetchall())
        want_cols = [d[0] for d in cur.description]
    finally:
        con.close()
    assert spark_df.columns == want_cols
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert len(got) == len(want)
    assert got == want
