"""Near-duplicate embeddings: random hyperplanes, exact cosines, connected components.

The signs of a vector's products with random hyperplanes give its bucket in
each of several tables. Vectors that share a bucket are compared by exact
cosine, in blocks by matrix products. A pair counts in the first table that
brings it together, so link counts need no list of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.tables import read_table, stored
from farebox.session import ship_package

COSINE = 0.9
#: Chance that all tables miss a pair at the threshold; vectors in a mean bucket; vectors in a block.
MISSED, BUCKET, BLOCK = 1e-4, 256, 1024


def table_sizes(vectors: int) -> tuple[int, int]:
    """Hyperplanes of a table, and tables, for so many distinct vectors."""
    bits = max(1, round(math.log2(max(2, vectors / BUCKET))))
    together = (1 - math.acos(COSINE) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - together))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bucketed(vectors: DataFrame, bits: int, tables: int) -> DataFrame:
    """``vectors`` (id, copies, vector) with ``codes``, the bucket in each table. Widths never mix."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby(batch["vector"].map(len)):
                planes = np.random.default_rng(width).standard_normal((width, tables * bits))
                signs = (unit_rows(part["vector"]) @ planes > 0).reshape(len(part), tables, bits)
                codes = signs @ (1 << np.arange(bits)) + (width << bits)
                yield part.assign(codes=list(codes))

    return vectors.mapInPandas(rows, "id long, copies long, vector array<float>, codes array<long>")


def block_links(group: pd.DataFrame) -> pd.DataFrame:
    """Links of one block, or between two: per vector its new links, and one neighbour to hang on to."""
    first, second, table = int(group["i"].iloc[0]), int(group["j"].iloc[0]), int(group["t"].iloc[0])
    a = group if first == second else group[group["chunk"] == first]
    b = group if first == second else group[group["chunk"] == second]
    ids_a, ids_b = a["id"].to_numpy(), b["id"].to_numpy()
    if not len(a) or not len(b):
        return pd.DataFrame({"id": [], "links": [], "to": []}).astype("int64")
    close = unit_rows(a["vector"]) @ unit_rows(b["vector"]).T >= COSINE
    if first == second:
        np.fill_diagonal(close, False)
    rows, columns = np.nonzero(close)
    if table and len(rows):
        codes_a, codes_b = np.stack(a["codes"].to_numpy()), np.stack(b["codes"].to_numpy())
        for at in range(0, len(rows), 100_000):
            r, c = rows[at:at + 100_000], columns[at:at + 100_000]
            close[r, c] = (codes_a[r, :table] != codes_b[c, :table]).all(axis=1)
    # Joined components: the smallest id reachable within the block.
    near_a, near_b = ids_a.copy(), ids_b.copy()
    top = np.iinfo(np.int64).max
    while close.any():
        low_a = np.minimum(near_a, np.where(close, near_b[None, :], top).min(axis=1))
        low_b = np.minimum(near_b, np.where(close, low_a[:, None], top).min(axis=0))
        if (low_a == near_a).all() and (low_b == near_b).all():
            break
        near_a, near_b = low_a, low_b
    out = [pd.DataFrame({"id": ids_a, "links": close @ b["copies"].to_numpy(), "to": near_a})]
    if first != second:
        out.append(pd.DataFrame({"id": ids_b, "links": a["copies"].to_numpy() @ close, "to": near_b}))
    found = pd.concat(out)
    return found[(found["links"] > 0) | (found["to"] != found["id"])]


def link_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per row of ``table``: key, n_links, component_id and kept.

    Vectors that are null, empty or zero, or hold null or non-finite numbers,
    link with nothing. Equal vectors are compared once and count as often as
    they occur. Rows that repeat a key are separate vectors of one id. Other
    columns are ignored.
    """
    spark = table.sparkSession
    ship_package(spark)
    v = F.col(vector)
    usable = v.isNotNull() & F.exists(v, lambda x: x != 0) & F.forall(v, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    rows = stored(table.select(F.col(key).alias("key"), F.when(usable, v).alias("vector")).select(
        "key", "vector", F.when(F.col("vector").isNotNull(), F.concat_ws("-", F.xxhash64("vector"), F.hash("vector")))
        .alias("same")), "vectors")
    distinct = stored(rows.filter("same IS NOT NULL AND key IS NOT NULL").groupBy("same").agg(
        F.min(F.struct("key", "vector")).alias("v"), F.count(F.lit(1)).alias("copies")).select(
        "same", F.col("v.key").alias("id"), "copies", F.col("v.vector").alias("vector")), "distinct-vectors")
    bits, tables = table_sizes(distinct.count())
    coded = stored(bucketed(distinct.select("id", "copies", "vector"), bits, tables), "vector-buckets")
    spread = coded.select("*", F.posexplode("codes").alias("t", "code"))
    # A crowded bucket is cut into chunks that meet pair by pair.
    crowded = stored(spread.groupBy("t", "code").agg(F.count(F.lit(1)).alias("n")).select(
        "t", "code", F.ceil(F.col("n") / BLOCK).cast("int").alias("chunks"), "n").filter("n > 1"), "bucket-sizes")
    dealt = (spread.join(crowded, ["t", "code"])
             .withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .withColumns({"i": F.least("chunk", "other"), "j": F.greatest("chunk", "other")}))
    found = stored(dealt.select("t", "code", "i", "j", "chunk", "id", "copies", "vector", "codes")
                   .groupBy("t", "code", "i", "j").applyInPandas(block_links, "id long, links long, to long"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    classes = (distinct.select("same", "id", "copies").join(counts, "id", "left")
               .join(roots.select(F.col("node").alias("id"), "root"), "id", "left")
               .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("root", "id").alias("component_id")))
    return (rows.select("key", "same").join(classes, "same", "left")
            .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "key").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates of every embedding."""
    return link_vectors(read_table(spark, folder, "embeddings"))
