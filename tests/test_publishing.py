"""A publication that stops at any catalog change leaves all old or all new rows."""

from __future__ import annotations

import uuid

from farebox.plans.lakehouse import Lakehouse


class StoppingSession:
    """A session that fails once it has run a number of SQL statements."""

    def __init__(self, spark, statements):
        self._spark, self._left = spark, statements

    def sql(self, text):
        if not self._left:
            raise InterruptedError(text)
        self._left -= 1
        return self._spark.sql(text)

    def __getattr__(self, name):
        return getattr(self._spark, name)


def test_stopped_publication_is_all_or_nothing(spark, tmp_path):
    prefix = f"p{uuid.uuid4().hex[:8]}_"
    Lakehouse(spark, str(tmp_path), prefix=prefix).create_layers()
    before, outcomes = None, []
    for statements in range(10):
        value = f"run {statements}"
        writer = Lakehouse(spark, str(tmp_path), prefix=prefix)
        routes = writer.stage("bronze", "routes", spark.createDataFrame([(value,)], "route_id string"))
        years = writer.stage_partitions("bronze", "delay", spark.createDataFrame(
            [(value, 2023), (value, 2024)], "route string, _year int"), "_year", [2023, 2024])
        writer.spark = StoppingSession(spark, statements)
        try:
            writer.publish(routes, years)
            stopped = False
        except InterruptedError:
            stopped = True
        reader = Lakehouse(spark, str(tmp_path), prefix=prefix)
        held = [r.route_id for r in reader.table("bronze", "routes").collect()]
        held += [r.route for r in reader.table("bronze", "delay").collect()]
        assert held in ([] if before is None else [before] * 3, [value] * 3)
        outcomes.append((stopped, held == [value] * 3))
        before = held[0] if held else None
    assert (True, False) in outcomes and (True, True) in outcomes and outcomes[-1] == (False, True)
