"""Connected components of chains, stars and random links."""

from __future__ import annotations

import random

from farebox.llm import components
from farebox.llm.components import connected_components
from farebox.llm.tables import stored


def test_components_equal_union_find(spark):
    rng = random.Random(1)
    links = ([(i, i + 1) for i in range(100, 140)] + [(500, 500 + i) for i in range(1, 60)] + [(7, 7), (3, 2), (3, 2)]
             + [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(110)])
    root = {x: x for link in links for x in link if link[0] != link[1]}
    for _ in range(len(root)):
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.root for r in got.collect()} == root
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_long_chains_take_few_rounds(spark, monkeypatch):
    labels = []
    monkeypatch.setattr(components, "stored", lambda df, label: labels.append(label) or stored(df, label))
    got = connected_components(spark.range(1000).selectExpr("id AS a", "id + 1 AS b"))
    assert got.agg({"node": "count", "root": "max"}).first() == (1001, 0)
    assert labels.count("hooks") <= 20
