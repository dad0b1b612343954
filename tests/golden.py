"""A small hand-made feed and three delay files with known results.

All values are made up for the tests. Spaces inside values are significant.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from farebox.sources.tables import GTFS_COLUMNS

ROUTES = [
    ("r1", "1", " 7 ", "Harbour", None, "3", None, None, None),
    ("r2", "1", "12", 'Mill, "Old" Rd', None, "3", None, None, None),
    ("r3", "1", "12", "Mill Night", None, "3", None, None, None),
    ("r4", "1", "", " ", None, "0", None, None, None),
    ("r5", "1", "40", "Unused", None, "3", None, None, None),
]

TRIPS = [
    ("r1", "wk", "t1", None, None, "0", None, None, None, None),
    ("r1", "wk", "t2", None, None, "1", None, None, None, None),
    ("r1", "sat", "t3", None, None, "", None, None, None, None),
    ("r2", "wk", "t4", None, None, "0", None, None, None, None),
    ("r2", "wk", "t5", None, None, None, None, None, None, None),
    ("r3", "wk", "t6", None, None, "1", None, None, None, None),
    ("r4", "wk", "t7", None, None, "0", None, None, None, None),
    ("r9", "wk", "t8", None, None, "0", None, None, None, None),
]

STOPS = [("s1", "101", "Quay", None, "10.5", "-20.25", None, None, None, None, None, "1")]

STOP_TIMES = [
    ("t1", "08:00:00", "08:00:00", "s1", "1", None, None, None, None),
    ("t1", "08:05:00", "08:05:00", "s2", "2", None, None, None, None),
    ("t1", "08:09:00", "08:09:00", "s3", "3", None, None, None, None),
    ("t2", "25:30:00", "25:30:00", "s3", "1", None, None, None, None),
    ("t2", "25:36:00", "25:36:00", "s4", "2", None, None, None, None),
    ("t4", "09:00:00", "09:00:00", "s1", "1", None, None, None, None),
    ("t4", "09:04:00", "09:04:00", "s5", "2", None, None, None, None),
    ("t5", "10:00:00", "10:00:00", "s6", "1", None, None, None, None),
    ("t6", "02:00:00", "02:00:00", None, "1", None, None, None, None),
    ("t8", "11:00:00", "11:00:00", "s1", "1", None, None, None, None),
    ("t99", "12:00:00", "12:00:00", "s2", "1", None, None, None, None),
]

# Delay files as lines: 2019 (old aliases, padded header, a zero delay, a short
# row), 2024 (a lettered branch, no route number, a leading zero, a negative
# delay), 2025 (renamed headers, byte-order mark, an unknown column, an extra cell).
DELAY_FILES = {
    1: ["Report Date,Route,Time,Day,Location,Incident, Delay ,Gap,Direction,Vehicle",
        "2019-03-04 00:00:00,7,06:10:00,Monday, Quay ,Mechanical,10,20,N,1001",
        "2019-03-04 00:00:00,7,07:00:00,Monday,Quay,Diversion,0,0,S,1002",
        "2019-03-05 00:00:00,99,08:00:00,Tuesday"],
    2: ["Date,Route,Time,Day,Location,Incident,Min Delay,Min Gap,Direction,Vehicle",
        "2024-01-02,12A,09:00,Tuesday,Mill,Security,15,30,E,2001",
        "2024-01-02,SHUTTLE,09:30,Tuesday, ,Security,30,,,",
        "2024-01-03,007,10:00,Wednesday,Quay,Mechanical,-2,5,W,2002"],
    3: ["\ufeffDate,Line,Time,Day,Station,Code,Min Delay,Min Gap,Bound,Vehicle,Note",
        "2025-01-01T00:00:00,7 HARBOUR,02:15,Wednesday,QUAY,MFO,7,14,N,3001,x",
        "2025-01-01T00:00:00,12 MILL,03:00,Wednesday,MILL,MFO,20,40,S,3002,x,extra"],
}
FILE_YEARS = {1: 2019, 2: 2024, 3: 2025}


def gtfs(spark: SparkSession, table: str, rows):
    schema = ", ".join(f"{c} string" for c in GTFS_COLUMNS[table])
    return spark.createDataFrame(rows, schema)


def routes(spark):
    return gtfs(spark, "routes", ROUTES)


def trips(spark):
    return gtfs(spark, "trips", TRIPS)


def stops(spark):
    return gtfs(spark, "stops", STOPS)


def stop_times(spark):
    return gtfs(spark, "stop_times", STOP_TIMES)


def lines_df(spark, files=None):
    """Delay lines; cells split on commas (none of the cells hold one), '' kept as ''."""
    files = files or DELAY_FILES
    rows = [(fid, n, text.split(",") if text else [])
            for fid, texts in files.items() for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_id long, line_no long, cells array<string>")


def chosen_df(spark, years=None):
    years = years or FILE_YEARS
    rows = [(fid, year, f"delay-{year}", None) for fid, year in years.items()]
    return spark.createDataFrame(
        rows, "file_id long, _year int, _source_file string, _resource_last_modified string")
