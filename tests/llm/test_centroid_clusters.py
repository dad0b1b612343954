"""Centroid clustering against a plain Python version, on vectors made up for the test."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from farebox.llm import centroid_clusters as C


def plain_clusters(rows, k, rounds=3):
    """vec_id -> expected result columns, one number at a time."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    kept.sort(key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in kept[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        for n, held in members.items():
            centroids[n] = [sum(column) // len(held) for column in zip(*held)]
    found = {i: nearest(v) for i, v in kept}
    inertia = {}
    for distance, n in found.values():
        inertia[n] = inertia.get(n, 0) + distance
    return {i: (n, d, inertia[n], sum(inertia.values()),
                hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest())
            for i, (d, n) in found.items()}


@pytest.mark.parametrize("count", [3, 400])
def test_equals_plain_version(spark, count):
    rng = random.Random(count)
    rows = [(i, [rng.choice([-0.51, 0.0, 0.25, rng.gauss(0, 0.2)]) for _ in range(64)]) for i in range(count)]
    rows += [(count, rows[0][1]), (count + 1, [0.0] * 64)]
    odd = [(-1, None), (-2, []), (-3, [0.1] * 63), (-4, [0.1] * 63 + [None]), (-5, [math.nan] * 64),
           (-6, [math.inf] + [0.0] * 63), (None, [0.0] * 64), (-7, [1e300] * 64)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, cluster string")
    found = {r.vec_id: tuple(r)[1:] for r in C.cluster_vectors(df.repartition(5)).collect()}
    assert found == plain_clusters(rows, 16)
    assert C.cluster_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize("block", [1, 2, 5, 64])
def test_encoding_is_lossless(block):
    vectors = np.random.default_rng(block).integers(-4, 4, (50, 64))
    row = C.Chunk.encode(vectors, block)
    entries, codes = row.entries, row.codes
    assert (np.hstack([e[c] for e, c in zip(entries, codes)]) == vectors).all()
    cluster, distance = row.nearest(vectors[:3])
    assert cluster[:3].tolist() == [0, 1, 2] and distance[:3].tolist() == [0, 0, 0]
