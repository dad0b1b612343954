"""The three layers (bronze, silver, gold) as catalog databases of Parquet tables.

A lakehouse is its storage root. Numbered version files under ``versions/``
say which folders make up each table, and the highest number counts. Publishing
writes all new rows to new folders first, then one new version file. That file's
rename decides: a job that stops before it changes nothing, and one that stops
after it has published everything, be it one table or many.

The session's catalog only mirrors the version file. Every use of the
lakehouse first brings the catalog up to date, so a new session, with an empty
catalog or one that a stopped job left behind, needs nothing but the root.
One job at a time may publish to a lakehouse.

Tables with years (bronze and silver delay) are partitioned by year and load.
A load is one write, such as a file's years or a batch of a stream. Replacing a
year drops its loads, and appending adds one. Silver keeps the load of
the bronze rows it came from, so what changed can be told from the loads alone.
"""

from __future__ import annotations

import json
import re
import time
import uuid
import zlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.delay_headers import DELAY_COLUMNS
from farebox.sources import storage
from farebox.sources.tables import GTFS_COLUMNS, GTFS_TABLE_ORDER

LAYERS = ("bronze", "silver", "gold")
# Rows that silver set aside, and sums that results are merged from; reports leave both out.
SIDE_LAYERS = ("quarantine", "sums")

# Partition column that names the write a row came with, beside the year. ``table`` hides it.
LOAD = "_load"

INGESTION_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("resource_id", T.StringType()),
    T.StructField("resource_name", T.StringType()),
    T.StructField("source_url", T.StringType()),
    T.StructField("last_modified", T.TimestampType()),
    T.StructField("checksum", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

BRONZE_DELAY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in DELAY_COLUMNS]
    + [T.StructField("_source_file", T.StringType()),
       T.StructField("_resource_last_modified", T.StringType()),
       T.StructField("_ingested_at", T.TimestampType()),
       T.StructField("_year", T.IntegerType()),
       T.StructField(LOAD, T.StringType())]
)


def bronze_gtfs_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in GTFS_COLUMNS[table]]
                        + [T.StructField("_ingested_at", T.TimestampType())])


# Folders and version files that this process wrote, with the time; only these are ever removed.
_WRITTEN: dict[str, float] = {}

Load = tuple[int, str]


def columns_sql(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


@dataclass
class Staged:
    """Fully written rows of a table that are not yet visible.

    Without ``year_column`` they are the whole table. With it they are loads
    that join the table's others, after those in ``drops`` left it.
    """

    layer: str
    table: str
    path: str
    columns: str
    rows: int = 0
    frame: DataFrame | None = None
    year_column: str | None = None
    loads: dict[Load, str] = field(default_factory=dict)
    partitions: dict[int, int] = field(default_factory=dict)  # year -> rows
    drops: Iterable[Load] | None = ()  # None: all loads that the table had
    buckets: list | None = None  # column and number
    built_from: dict = field(default_factory=dict)

    def entry(self, old: dict | None, number: int) -> dict:
        """The table's entry in version ``number``, given its entry before."""
        new = {"columns": self.columns, "buckets": self.buckets, "year_column": self.year_column,
               "path": self.path, "changed": number, "built_from": self.built_from}
        keeps_loads = old is not None and self.year_column is not None and self.drops is not None
        if keeps_loads:
            new["columns"] = old["columns"]
            gone = set(self.drops)
            kept = [load for load in old["loads"] if (load[0], load[1]) not in gone]
        else:
            kept = []
        new["loads"] = kept + [[*load, path] for load, path in self.loads.items()]
        same_shape = old is not None and all(old[k] == new[k] for k in ("columns", "buckets", "year_column"))
        # A new shape, or loads that keep their name but not their place, need a new catalog entry.
        new["created"] = old["created"] if same_shape and (keeps_loads or not self.year_column) else number
        return new


class Lakehouse:
    """Bronze, silver and gold tables under one storage root.

    ``prefix`` is put in front of the layer names to form database names, so
    several lakehouses can share one catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "",
                 trip_buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self._mirrored: int | None = None
        # Buckets for silver trips and stop times (by trip_id); 0 turns bucketing off.
        self.trip_buckets = (int(spark.conf.get("spark.sql.shuffle.partitions"))
                             if trip_buckets is None else trip_buckets)

    # -- names -------------------------------------------------------------
    def database(self, layer: str) -> str:
        if layer not in LAYERS + SIDE_LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def exists(self, layer: str, table: str) -> bool:
        return f"{layer}.{table}" in self.version()["tables"]

    def table(self, layer: str, table: str, with_loads: bool = False) -> DataFrame:
        self.open()
        rows = self.spark.table(self.name(layer, table))
        return rows if with_loads else rows.drop(LOAD)

    def snapshot(self, layer: str, table: str) -> DataFrame:
        """A table without years as it is now, whatever is published later."""
        schema = self.table(layer, table).schema
        return self.spark.read.schema(schema).parquet(self.version()["tables"][f"{layer}.{table}"]["path"])

    def tables(self, layer: str) -> list[str]:
        return sorted(name.split(".")[1] for name in self.open()["tables"] if name.startswith(f"{layer}."))

    # -- versions ------------------------------------------------------------
    def version(self) -> dict:
        """The saved version: every table's folders, and how far streams have come."""
        names = storage.names(f"{self.root}/versions")
        if not names:
            return {"number": 0, "reset": 0, "tables": {}, "streams": {}}
        with storage.open_input(f"{self.root}/versions/{max(names)}") as saved:
            return json.loads(saved.read())

    def changed(self, *names: str) -> dict[str, int]:
        """For each table, named ``layer.table``, the version that last changed it."""
        tables = self.version()["tables"]
        return {name: tables[name]["changed"] for name in names}

    def built_from(self, layer: str, table: str) -> dict | None:
        """What a table was published as built from, None if there is no such table."""
        entry = self.version()["tables"].get(f"{layer}.{table}")
        return entry and entry["built_from"]

    def loads(self, layer: str, table: str) -> set[Load]:
        """Year and load of all rows in a table with years."""
        entry = self.version()["tables"].get(f"{layer}.{table}")
        return {(load[0], load[1]) for load in entry["loads"]} if entry else set()

    def stream_progress(self, stream: str) -> dict | None:
        return self.version()["streams"].get(stream)

    def _catalog_version(self) -> int:
        """The version that the catalog mirrors, -1 if none of this root."""
        name = self.database("bronze")
        if not self.spark.catalog.databaseExists(name):
            return -1
        described = self.spark.sql(f"DESCRIBE DATABASE EXTENDED {name}").collect()
        found = re.search(rf"\(version,(\d+) of {self._root_key()}\)", " ".join(str(r[1]) for r in described))
        return int(found[1]) if found else -1

    def _root_key(self) -> str:
        return f"{zlib.crc32(self.root.encode()):08x}"

    def open(self) -> dict:
        """Bring the catalog to the saved version, and return that.

        Every statement may run twice, so a session that stopped midway is simply caught up with.
        """
        saved = self.version()
        if saved["number"] in (0, self._mirrored):
            return saved
        held = self._catalog_version()
        if held != saved["number"]:
            if held < 0:
                self.create_databases()
            if held < saved["reset"]:
                self._drop_unknown(saved["tables"])
            for name, entry in saved["tables"].items():
                if entry["changed"] > held:
                    self._mirror(name, entry, held)
            self.spark.sql(f"ALTER DATABASE {self.database('bronze')} SET DBPROPERTIES "
                           f"('version' = '{saved['number']} of {self._root_key()}')")
        self._mirrored = saved["number"]
        return saved

    def _drop_unknown(self, tables: dict) -> None:
        for layer in LAYERS + SIDE_LAYERS:
            # Spark lists temporary views with every database.
            for found in self.spark.catalog.listTables(self.database(layer)):
                if not found.isTemporary and f"{layer}.{found.name}" not in tables:
                    self.spark.sql(f"DROP TABLE IF EXISTS {self.name(layer, found.name)}")

    def _mirror(self, name: str, entry: dict, held: int) -> None:
        """Point the catalog's entry of one table at the folders of ``entry``."""
        table, year = self.name(*name.split(".")), entry["year_column"]
        created = entry["created"] > held
        if created:
            shape = f" PARTITIONED BY (`{year}`, `{LOAD}`)" if year else ""
            if entry["buckets"]:
                column, number = entry["buckets"]
                shape += f" CLUSTERED BY (`{column}`) SORTED BY (`{column}`) INTO {number} BUCKETS"
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            self.spark.sql(f"CREATE TABLE {table} ({entry['columns']}) USING parquet{shape} LOCATION '{entry['path']}'")
        elif not year:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{entry['path']}'")
        if year:
            def spec(load: Load) -> str:
                return f"PARTITION (`{year}` = {load[0]}, `{LOAD}` = '{load[1]}')"

            wanted = {(y, load): path for y, load, path in entry["loads"]}
            known = set() if created else {
                (int(r[0].split("/")[0].split("=")[1]), r[0].split("/")[1].split("=")[1])
                for r in self.spark.sql(f"SHOW PARTITIONS {table}").collect()}
            gone, new = sorted(known - set(wanted)), sorted(set(wanted) - known)
            for at in range(0, len(gone), 500):
                self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS " + ", ".join(map(spec, gone[at:at + 500])))
            for at in range(0, len(new), 500):
                self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(
                    f"{spec(load)} LOCATION '{wanted[load]}'" for load in new[at:at + 500]))
        self.spark.sql(f"REFRESH TABLE {table}")

    # -- layers ------------------------------------------------------------
    def create_databases(self) -> None:
        """Create the layers' databases, if missing."""
        for layer in LAYERS + SIDE_LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} "
                           f"LOCATION '{self.root}/{layer}'")

    def _empty_bronze(self) -> list[Staged]:
        found = [self._empty("bronze", t, columns_sql(bronze_gtfs_schema(t))) for t in GTFS_TABLE_ORDER]
        delay = self._empty("bronze", "delay", columns_sql(BRONZE_DELAY_SCHEMA))
        delay.year_column = "_year"
        return [*found, delay, self._empty("bronze", "ingestion_log", columns_sql(INGESTION_LOG_SCHEMA))]

    def _empty(self, layer: str, table: str, columns: str) -> Staged:
        return Staged(layer, table, self.new_folder(layer, table), columns)

    def create_layers(self) -> None:
        """Create the databases and the empty bronze tables, if missing."""
        self.create_databases()
        missing = [s for s in self._empty_bronze() if not self.exists(s.layer, s.table)]
        if missing:
            self.publish(*missing)

    def reset(self) -> None:
        """Drop every table of all layers and forget streams, then create empty bronze tables."""
        self.create_databases()
        self.publish(*self._empty_bronze(), reset=True)

    # -- staging and publishing ---------------------------------------------
    def new_folder(self, layer: str, table: str) -> str:
        """A folder for new rows; it exists once something is written to it."""
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        path = f"{self.root}/{layer}/{table}/v{stamp}-{uuid.uuid4().hex[:8]}"
        _WRITTEN[path] = time.time()
        return path

    def stage(self, layer: str, table: str, df: DataFrame, bucket_by: str | None = None,
              year_column: str | None = None, drops: Iterable[Load] | None = (), loads: Iterable[Load] = (),
              built_from: dict | None = None) -> Staged:
        """Write ``df`` in full as new, not yet visible rows of a table.

        With ``bucket_by``, readers that join or group on that column find the
        rows partitioned by it and skip the shuffle. With ``year_column``, ``df`` also has
        the column of loads; ``loads`` names those that count as written even if they have no rows.
        """
        return self._stage(df, {None: (layer, table, df.columns)}, bucket_by, year_column, drops, loads, built_from)[0]

    def stage_split(self, table: str, df: DataFrame, columns: Sequence[str], aside: Sequence[str],
                    **options) -> list[Staged]:
        """Write ``df`` once for two tables: silver, and what ``_failed`` marks to the quarantine.

        ``columns`` are those of the silver table, ``aside`` those of the quarantine.
        """
        return self._stage(df, {False: ("silver", table, columns), True: ("quarantine", table, aside)}, **options)

    def _stage(self, df: DataFrame, targets: dict, bucket_by: str | None = None, year_column: str | None = None,
               drops: Iterable[Load] | None = (), loads: Iterable[Load] = (), built_from: dict | None = None) -> list[Staged]:
        layer, table, _ = next(iter(targets.values()))
        path = self.new_folder(layer, table)
        split = ["_failed"] if len(targets) > 1 else []
        keys = [*split, *([year_column, LOAD] if year_column else [])]
        buckets = [bucket_by, self.trip_buckets] if bucket_by and self.trip_buckets > 0 else None
        if buckets:
            # Only tables can be written in buckets; dropping the entry of this one leaves its files.
            temp = f"{self.database(layer)}.{table}__staged_{uuid.uuid4().hex[:8]}"
            writer = (df.repartition(buckets[1], bucket_by).write.format("parquet").option("path", path)
                      .bucketBy(buckets[1], bucket_by).sortBy(bucket_by))
            (writer.partitionBy(*keys) if keys else writer).saveAsTable(temp)
            self.spark.sql(f"DROP TABLE {temp}")
        else:
            df.write.mode("errorifexists").partitionBy(*keys).parquet(path)
        # An all-empty write leaves no files, so the schema is given rather than inferred.
        written = self.spark.read.schema(df.schema).parquet(path)
        counts = [tuple(r) for r in written.groupBy(*keys).count().collect()]
        found = []
        for failed, (layer, table, columns) in targets.items():
            own = [c[len(split):] for c in counts if not split or c[0] == failed]
            folder = f"{path}/_failed={str(failed).lower()}" if split else path
            frame = (written.where(F.col("_failed") == failed) if split else written).select(*columns)
            staged = Staged(layer, table, folder, columns_sql(frame.schema), sum(c[-1] for c in own), frame,
                            year_column, drops=drops, buckets=buckets if bucket_by in columns else None, built_from=built_from or {})
            if year_column:
                for year, _, rows in own:
                    staged.partitions[year] = staged.partitions.get(year, 0) + rows
                staged.loads = {load: f"{folder}/{year_column}={load[0]}/{LOAD}={load[1]}"
                                for load in sorted({*loads, *(c[:2] for c in own)})}
            found.append(staged)
        return found

    def stage_partitions(self, layer: str, table: str, df: DataFrame, year_column: str,
                         years: Iterable[int] | None = None) -> Staged:
        """Write ``df`` as one new load of a table with years.

        It replaces what the table held of ``years``, so that a listed year
        without rows ends up empty. Without ``years`` it only adds rows.
        """
        load = self.new_folder(layer, table).rsplit("/", 1)[1]
        replaced = set(years or ())
        drops = [held for held in self.loads(layer, table) if held[0] in replaced]
        return self.stage(layer, table, df.withColumn(LOAD, F.lit(load)), year_column=year_column, drops=drops)

    def emptied(self, layer: str, table: str, drops: Iterable[Load] | None = None) -> list[Staged]:
        """A version of a table without the loads in ``drops``, or without any rows; nothing if there is no such table."""
        entry = self.version()["tables"].get(f"{layer}.{table}")
        if entry is None:
            return []
        staged = self._empty(layer, table, entry["columns"])
        staged.year_column, staged.drops = entry["year_column"], drops
        return [staged]

    def publish(self, *staged: Staged, streams: dict | None = None, reset: bool = False) -> None:
        """Make staged rows visible, all of them or none, and save how far ``streams`` have come."""
        saved = self.open()
        number = saved["number"] + 1
        tables = {} if reset else dict(saved["tables"])
        for s in staged:
            name = f"{s.layer}.{s.table}"
            tables[name] = s.entry(tables.get(name), number)
        version = {"number": number, "reset": number if reset else saved["reset"], "tables": tables,
                   "streams": {} if reset else {**saved["streams"], **(streams or {})}}
        path = f"{self.root}/versions/{number:012d}.json"
        _WRITTEN[path] = time.time()
        storage.write_bytes(path, json.dumps(version).encode("utf-8"))
        self.open()

    def write(self, layer: str, table: str, df: DataFrame, bucket_by: str | None = None) -> Staged:
        """Stage and publish one whole table, bucketed by ``bucket_by`` if given."""
        staged = self.stage(layer, table, df, bucket_by)
        self.publish(staged)
        return staged

    # -- storage -------------------------------------------------------------
    def unused_folders(self) -> list[str]:
        """Folders and version files on storage that the saved version does not need."""
        saved = self.version()
        used = {f"{self.root}/versions/{saved['number']:012d}.json"}
        paths = [e["path"] for e in saved["tables"].values()]
        paths += [load[2] for e in saved["tables"].values() for load in e["loads"]]
        paths += [s["headers"] for s in saved["streams"].values() if s.get("headers")]
        depth = self.root.count("/") + 4  # <root>/<layer>/<table>/<folder>
        used |= {"/".join(path.split("/")[:depth]) for path in paths}
        found = [f"{self.root}/versions/{name}" for name in storage.names(f"{self.root}/versions")]
        for layer in (*LAYERS, *SIDE_LAYERS, "streams"):
            for table in storage.names(f"{self.root}/{layer}"):
                found += [f"{self.root}/{layer}/{table}/{name}" for name in storage.names(f"{self.root}/{layer}/{table}")]
        return sorted(path for path in found if path not in used)

    def clear_unused(self, min_age_seconds: float = 7 * 86400) -> list[str]:
        """Remove unused folders that this process wrote at least that long ago; returns their paths.

        Leave the age above the longest job's time, since what a job has staged
        is unused until it is published. Folders of other processes stay;
        ``unused_folders`` lists them for the storage's own retention rules.
        """
        latest = time.time() - min_age_seconds
        gone = [path for path in self.unused_folders() if _WRITTEN.get(path, latest + 1) <= latest]
        for path in gone:
            storage.remove(path)
            del _WRITTEN[path]
        return gone

    # -- reports -------------------------------------------------------------
    def row_counts(self) -> DataFrame:
        """``layer, table_name, rows`` for every table in the three layers."""
        rows = []
        for layer in LAYERS:
            for table in self.tables(layer):
                rows.append((layer, table, self.table(layer, table).count()))
        schema = "layer string, table_name string, rows bigint"
        return self.spark.createDataFrame(rows, schema)

    def delay_year_counts(self) -> DataFrame:
        """``year, rows`` of the bronze delay table."""
        return (self.table("bronze", "delay").groupBy(F.col("_year").alias("year"))
                .agg(F.count(F.lit(1)).cast("bigint").alias("rows")))
