"""Landing downloaded parts as whole files."""

from __future__ import annotations

import os
import tracemalloc

import pytest
from farebox.sources import storage


def parts_of(spark, rows):
    return spark.createDataFrame(rows, "target string, part int, path string")


def test_joining_holds_no_whole_file(tmp_path):
    part = tmp_path / "part"
    part.write_bytes(bytes(32 << 20))
    tracemalloc.start()
    assert storage.join_files([str(part)] * 3, str(tmp_path / "out")) == 96 << 20
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 << 20
