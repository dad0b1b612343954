"""Embedding links against all cosines."""

from __future__ import annotations

import numpy as np
import pytest

from farebox.llm import embedding_links


@pytest.mark.parametrize("block", [1024, 40])
def test_links_equal_all_cosines(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_links, "BLOCK", block)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((60, 24))
    good = np.concatenate([centres, centres[rng.integers(0, 60, 400)] + rng.standard_normal((400, 24)) * rng.uniform(
        0.1, 0.5, (400, 1)), np.repeat(centres[:1], 90, axis=0)]).astype(np.float32)
    odd = [None, [], [0.0] * 24, [1.0, None] * 12, [float("nan")] * 24, [float("inf")] * 24, [1.0, 0.0], [2.0, 0.0]]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(good)] + [(5000 + i, v, 1) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in embedding_links.link_vectors(spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, id int")).collect()}
    assert len(got) == len(rows)
    unit = good.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    root = np.arange(len(good))
    for _ in range(50):
        root = np.where(links, root[None, :], len(good)).min(axis=1)
    assert [got[i].n_links for i in range(len(good))] == (links.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(len(good))] == root.tolist()
    assert [got[5000 + i].n_links for i in range(len(odd))] == [0] * 6 + [1, 1]
    assert got[5007].component_id == 5006 and not got[5007].kept


def test_empty_table(spark):
    assert embedding_links.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
