"""Shared fixture: one local Spark session for all tests."""

from __future__ import annotations

import pytest
from helpers import make_spark


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    yield make_spark(tmp_path_factory)
