"""Centroid clustering (k-means) of embeddings on exact integers.

Vectors become integers, and each chunk of them is stored dictionary-encoded:
every block of neighbouring dimensions keeps its distinct subvectors once, and
a vector is a list of codes. A round measures each distinct subvector against
the centroids once, adds up the partial distances by code, and sums clusters
by how often they hold each code. Nothing is rounded, so the order of rows and
the number of tasks cannot change the result.

Chunks have dictionaries of their own, so none grows with the data, and only
cluster sums (clusters times dimensions) reach the Spark driver.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import read_table, stored
from farebox.session import ship_package

CLUSTERS = 16
ROUNDS = 3
DIMENSIONS = 64
#: A component x counts as the integer floor(SCALE * x).
SCALE = 64
#: Dimensions of a subvector.
BLOCK = 2
#: Largest integer component; squared distances over all dimensions then fit into 64 bits.
LARGEST = 2 ** 27


def usable(embedding: Column, dimensions: int = DIMENSIONS) -> Column:
    """Whether a vector has all its dimensions, each finite and within the exact range."""
    limit = F.lit(float(LARGEST // SCALE))
    return (F.size(embedding) == dimensions) & F.forall(
        embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))


def to_integers(embeddings: list) -> np.ndarray:
    return np.floor(np.stack(embeddings).astype(float) * SCALE).astype(np.int64)


class Chunk:
    """Vectors as codes of distinct subvectors: a dictionary and a column of codes for each block."""

    def __init__(self, entries: list[np.ndarray], codes: list[np.ndarray]):
        self.entries, self.codes = entries, codes

    @classmethod
    def encode(cls, vectors: np.ndarray, block: int = BLOCK) -> Chunk:
        block = math.gcd(block, vectors.shape[1])  # blocks of one width
        found = [np.unique(vectors[:, at:at + block], axis=0, return_inverse=True)
                 for at in range(0, vectors.shape[1], block)]
        return cls([entries for entries, _ in found], [codes.reshape(-1) for _, codes in found])

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest centroid of each vector, the first of equals, and its squared distance."""
        total, at = np.zeros((len(self.codes[0]), len(centroids)), np.int64), 0
        for entries, codes in zip(self.entries, self.codes):
            part = centroids[:, at:at + entries.shape[1]]
            total += ((entries[:, None, :] - part[None]) ** 2).sum(axis=2)[codes]
            at += entries.shape[1]
        cluster = total.argmin(axis=1)
        return cluster, total[np.arange(len(total)), cluster]

    def sums(self, cluster: np.ndarray, clusters: int) -> np.ndarray:
        """Componentwise sum of each cluster's vectors."""
        found = []
        for entries, codes in zip(self.entries, self.codes):
            held = np.bincount(codes * clusters + cluster, minlength=len(entries) * clusters)
            found.append(held.reshape(len(entries), clusters).T @ entries)
        return np.hstack(found)

    def to_row(self) -> dict:
        return {"entries": np.concatenate(self.entries).astype("<i8").tobytes(),
                "sizes": [len(e) for e in self.entries],
                "codes": np.concatenate(self.codes).astype("<u4").tobytes()}

    @classmethod
    def from_row(cls, entries: bytes, sizes: list[int], codes: bytes) -> Chunk:
        table = np.frombuffer(entries, "<i8").reshape(sum(sizes), -1)
        return cls(np.split(table, np.cumsum(sizes)[:-1]),
                   np.split(np.frombuffer(codes, "<u4").astype(np.int64), len(sizes)))


def encoded(vectors: DataFrame) -> DataFrame:
    """One row for each chunk of ``vectors`` (vec_id, embedding): its ids and its encoding."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                chunk = Chunk.encode(to_integers(batch["embedding"].tolist()))
                yield pd.DataFrame([{"ids": batch["vec_id"].to_numpy("<i8").tobytes(), **chunk.to_row()}])

    return vectors.mapInPandas(encode, "ids binary, entries binary, sizes array<int>, codes binary")


def chunks_of(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, Chunk]]:
    for batch in batches:
        for row in batch.itertuples():
            yield np.frombuffer(row.ids, "<i8"), Chunk.from_row(row.entries, row.sizes, row.codes)


def cluster_sums(chunks: DataFrame, centroids: np.ndarray) -> list:
    """Rows cluster, dimension, total, vectors, inertia after assigning all vectors."""
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        k = len(centroids)
        totals, held, inertia = np.zeros_like(centroids), np.zeros(k, np.int64), np.zeros(k, np.int64)
        for _, chunk in chunks_of(batches):
            cluster, distance = chunk.nearest(centroids)
            totals += chunk.sums(cluster, k)
            held += np.bincount(cluster, minlength=k)
            np.add.at(inertia, cluster, distance)
        cluster, dimension = np.nonzero(np.broadcast_to(held[:, None] > 0, totals.shape))
        yield pd.DataFrame({"cluster": cluster, "dimension": dimension, "total": totals[cluster, dimension],
                            "vectors": held[cluster], "inertia": inertia[cluster]})

    return (chunks.mapInPandas(add_up, "cluster int, dimension int, total long, vectors long, inertia long")
            .groupBy("cluster", "dimension").agg(*[F.sum(c).alias(c) for c in ("total", "vectors", "inertia")])
            .collect())


def cluster_vectors(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    dimensions: int = DIMENSIONS) -> DataFrame:
    """Cluster, squared distance and inertia of every usable vector of ``embeddings`` (vec_id, embedding).

    Vectors without an id, of another size, or with a null, non-finite or
    out-of-range component are left out. Repeated rows count as often as they
    occur; equal distances go to the cluster of smaller number. With fewer vectors
    than ``clusters``, each starts one; an empty table gives no rows. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    vectors = embeddings.select("vec_id", "embedding").filter(F.col("vec_id").isNotNull() & usable(
        F.col("embedding"), dimensions))
    chunks = stored(encoded(vectors), "vector-codes")
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order, "embedding").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    centroids = to_integers([row["embedding"] for row in first])
    for _ in range(rounds):
        for row in cluster_sums(chunks, centroids):
            centroids[row["cluster"], row["dimension"]] = row["total"] // row["vectors"]
    inertia = {row["cluster"]: row["inertia"] for row in cluster_sums(chunks, centroids)}
    of_cluster = np.array([inertia.get(c, 0) for c in range(len(centroids))])
    digests = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, chunk in chunks_of(batches):
            cluster, distance = chunk.nearest(centroids)
            yield pd.DataFrame({"vec_id": ids, "cluster": cluster, "distance": distance,
                                "cluster_inertia": of_cluster[cluster], "inertia": int(of_cluster.sum()),
                                "centroid_sha256": digests[cluster]})

    return chunks.mapInPandas(assign, RESULT)


RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of all embeddings in ``folder``."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
