"""Header binding of drifting delay files: aliases, rightmost wins, ragged lines."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from farebox.operators.delay_headers import (
    conform_lines,
    header_drift_report,
    header_map,
    ragged_delay_lines,
    repeated_delay_records,
)


def lines(spark, files):
    rows = [(fid, n, cells) for fid, all_cells in files.items() for n, cells in enumerate(all_cells)]
    return spark.createDataFrame(rows, "file_id long, line_no long, cells array<string>")


def test_rightmost_header_wins_even_when_empty(spark):
    df = lines(spark, {1: [["Delay", "Min Delay"], ["5", ""]]})
    row = conform_lines(df).collect()[0]
    assert row.min_delay is None


def test_missing_vehicle_and_unknown_columns(spark):
    df = lines(spark, {1: [["\ufeff Date ", "LINE", "note", None], ["2024-01-02", "7", "x", "y"]]})
    row = conform_lines(df).collect()[0]
    assert (row.report_date, row.route, row.vehicle) == ("2024-01-02", "7", None)
    positions = {(r.column_name, r.position) for r in header_map(df).collect()}
    assert positions == {("report_date", 0), ("route", 1)}


def test_cells_kept_byte_for_byte_and_blank_is_null(spark):
    df = lines(spark, {1: [["Date", "Location"], ["", " "], [], ["d", " Quay\t"]]})
    rows = sorted(conform_lines(df).collect(), key=lambda r: r.line_no)
    assert [(r.report_date, r.location) for r in rows] == [(None, " "), (None, None), ("d", " Quay\t")]


def test_header_is_lowest_line_even_with_gaps(spark):
    df = spark.createDataFrame([(1, 10, ["Route"]), (1, 30, ["7"]), (1, 20, ["8"])],
                               "file_id long, line_no long, cells array<string>")
    assert sorted(r.route for r in conform_lines(df).collect()) == ["7", "8"]


def test_drift_report(spark):
    df = lines(spark, {1: [["Date", "Delay", "Min Delay", "Note", None], ["x"]]})
    row = header_drift_report(df).collect()[0]
    assert row.doubled == ["min_delay"]
    assert row.unknown == [None, "Note"]
    assert row.missing == sorted(["route", "time", "day", "location", "incident", "min_gap",
                                  "direction", "vehicle"])


def test_ragged_counts(spark):
    df = lines(spark, {1: [["a", "b", "c"], ["1"], [], ["1", "2", "3", "4"], ["1", "2", "3"]],
                       2: [["Route"]]})
    got = {r.file_id: r for r in ragged_delay_lines(df).collect()}
    assert got[1] == Row(file_id=1, header_width=3, lines=4, blank=1, short=1, long=1)
    assert got[2].lines == 0


def test_repeated_records_group_null_equal(spark):
    df = lines(spark, {1: [["Route", "Delay"], ["7", None], ["7", None], ["7", "1"], [], []]})
    got = sorted((r.first_line, r.copies) for r in repeated_delay_records(conform_lines(df)).collect())
    assert got == [(1, 2), (4, 2)]


HEADER = ["Date", "Route", "Time", "Day", "Location", "Incident", "Min Delay", "Min Gap", "Bound",
          "Vehicle", "Note"]
ROWS = [["2024-01-02", "7", "09:00", "Tue", "Quay", "Mech", "5", "10", "N", "1", "x"],
        ["2024-01-03", None, "", "Wed", " ", "Mech", "0", "", "S", "2", ""],
        ["2024-01-04", "52A"]]


@settings(max_examples=8, deadline=None)
@given(st.permutations(list(range(len(HEADER)))))
def test_permuting_columns_changes_nothing(spark, order):
    def permuted(cells):
        padded = cells + [None] * (len(HEADER) - len(cells))
        return [padded[i] for i in order]

    base = conform_lines(lines(spark, {1: [HEADER] + ROWS})).drop("file_id")
    moved = conform_lines(lines(spark, {1: [permuted(HEADER)] + [permuted(r) for r in ROWS]}))
    assert sorted(map(tuple, moved.drop("file_id").collect())) == sorted(map(tuple, base.collect()))
