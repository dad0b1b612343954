"""Near-duplicate documents by Order MinHash.

A text is its sequence of shingles of five words, each labelled with its
occurrence so that all are distinct. Every table keeps the two smallest
shingles under its own hash, in text order; texts with an equal pair in a
table are candidates. A banded alignment of the labelled shingles then gives
the share that both texts have in the same order.

Candidates are never paired within a whole bucket. Texts are first compared
with the most crowded text of each of their buckets, their leaders, which links
a group of copies to its original. Texts that are still apart can only be alike if
they deviate from their leader in the same shingles, so they are compared with
the text that shares most deviations, and then only where the deviations
allow the similarity.
"""

from __future__ import annotations

import functools
import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.tables import read_table, small_side, stored
from farebox.session import ship_package

WORDS, SIMILARITY = 5, 0.8
#: Two texts with a similarity of 0.8 share a table's pair with a chance of about 0.64.
TABLES = 12

#: White space and ASCII punctuation part words; all other bytes are letters.
PARTING = bytes(32 if b < 48 or 57 < b < 65 or 90 < b < 97 or 122 < b < 128 else b for b in range(256))
ODD = np.uint64(0x9E3779B97F4A7C15)


@functools.cache
def constants() -> tuple[np.ndarray, np.ndarray]:
    """Random values of the 256 bytes, and of the tables."""
    rng = np.random.default_rng(20)
    return (rng.integers(1, 2**63, 256, dtype=np.uint64), rng.integers(1, 2**63, (TABLES, 1), dtype=np.uint64) | np.uint64(1))


@functools.lru_cache(4)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2 ** 64."""
    inverse = np.uint64(pow(int(ODD), -1, 2**64))
    return tuple(np.concatenate(([np.uint64(1)], np.cumprod(np.full(size, base, np.uint64)))) for base in (ODD, inverse))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(text: str) -> np.ndarray:
    """64-bit hashes of the text's word shingles, each labelled with its occurrence.

    Case and punctuation don't count. A text of one to four words is one
    shingle; one without words has none.
    """
    data = np.frombuffer(text.lower().encode(errors="replace").translate(PARTING), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], data == 32, [True]))))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = powers(1 << max(14, len(data).bit_length()))
    sums = np.concatenate(([np.uint64(0)], np.cumsum(constants()[0][data] * up[:len(data)])))
    words = mixed((sums[ends] - sums[starts]) * down[starts])
    width = min(WORDS, len(words))
    found = words[:len(words) - width + 1].copy()
    for k in range(1, width):
        found = found * ODD + words[k:len(words) - width + 1 + k]
    found = mixed(found)
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    new = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    if not new.all():
        at = np.arange(len(found))
        labels = np.empty(len(found), np.uint64)
        labels[order] = at - np.maximum.accumulate(np.where(new, at, 0))
        found = np.where(labels > 0, mixed(found + labels * ODD), found)
    return found


def sketch(found: np.ndarray) -> np.ndarray:
    """Per table, a hash of the two smallest shingles in text order."""
    seeds = constants()[1]
    hashed = (found[None, :] ^ seeds) * seeds
    hashed ^= hashed >> np.uint64(32)
    rows = np.arange(TABLES)
    first = hashed.argmin(axis=1)
    if len(found) > 1:
        hashed[rows, first] = np.uint64(2**64 - 1)
        second = hashed.argmin(axis=1)
        first, second = np.minimum(first, second), np.maximum(first, second)
        pair = mixed(found[first]) * ODD + found[second]
    else:
        pair = found[first]
    return mixed(pair + seeds[:, 0])


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shingles that both texts have in the same order, as a share of all their shingles.

    Labelled shingles match at most one place each, so the best alignment is
    the longest increasing run of places. Matches further off the diagonal
    than a similarity of ``SIMILARITY`` allows are left out.
    """
    if not len(a) or not len(b):
        return 0.0
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = (1 - SIMILARITY) * (len(a) + len(b)) / (1 + SIMILARITY) + 1
    near = np.abs(in_a - in_b) <= band
    places = in_b[near][np.argsort(in_a[near])]
    if len(places) > 1 and (np.diff(places) < 0).any():
        tails: list[int] = []
        for place in places.tolist():
            k = bisect_left(tails, place)
            tails[k:k + 1] = [place]
        same = len(tails)
    else:
        same = len(places)
    return same / (len(a) + len(b) - same)


def sketched(docs: DataFrame) -> DataFrame:
    """doc_id, text_key (equal for texts with equal words), n_shingles and the table keys."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(text) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_shingles": [len(f) for f in found],
                "text_key": [hashlib.blake2b(f.tobytes(), digest_size=12).hexdigest() for f in found],
                "keys": [sketch(f).view(np.int64) if len(f) else [] for f in found]})

    return docs.mapInPandas(rows, "doc_id long, n_shingles int, text_key string, keys array<long>")


def shingled(docs: DataFrame) -> DataFrame:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["doc_id"], "marks": [shingles(t).view(np.int64) for t in batch["text"]]})

    return docs.mapInPandas(rows, "id long, marks array<long>")


def with_marks(pairs: DataFrame, marks: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the shingles of a as x and those of b as y."""
    return (pairs.join(marks.select(F.col("id").alias("a"), F.col("marks").alias("x")), "a")
            .join(marks.select(F.col("id").alias("b"), F.col("marks").alias("y")), "b"))


def similar(pairs: DataFrame, marks: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            good = [similarity(x.view(np.uint64), y.view(np.uint64)) >= SIMILARITY for x, y in zip(batch["x"], batch["y"])]
            yield batch.loc[good, ["a", "b"]]

    return with_marks(pairs, marks).select("a", "b", "x", "y").mapInPandas(check, "a long, b long")


def deviations(members: DataFrame, marks: DataFrame) -> DataFrame:
    """id, top and ``off``: the shingles that only one of a text and its leader has."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["a"], "top": batch["b"], "off": [
                np.setxor1d(x, y, assume_unique=True) for x, y in zip(batch["x"], batch["y"])]})

    pairs = members.select(F.col("id").alias("a"), F.col("top").alias("b"))
    return with_marks(pairs, marks).select("a", "b", "x", "y").mapInPandas(compare, "id long, top long, off array<long>")


def near_in_size(a: str, b: str):
    """Texts whose shingle counts differ more cannot reach the similarity."""
    return F.least(a, b) >= SIMILARITY * F.greatest(a, b)


def group_copies(docs: DataFrame) -> DataFrame:
    """doc_id, group_id and kept for every row of ``docs`` (doc_id, text).

    group_id is the smallest doc_id of the near copies linked to a document,
    itself included, and ``kept`` marks that document. Texts with equal words
    are one text from the start. Null texts and texts without words are copies
    of nothing, as are rows with a null doc_id or one that names different
    texts. Rows that repeat a document get its group. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    named = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL")
    found = stored(sketched(named), "copy-sketches").filter("n_shingles > 0")
    unclear = stored(found.groupBy("doc_id").agg(F.min("text_key").alias("low"), F.max("text_key").alias("high"))
                     .filter("low < high").select("doc_id"), "copy-unclear")
    found = found.join(small_side(unclear), "doc_id", "left_anti")
    texts = stored(found.groupBy("text_key").agg(F.min(F.struct("doc_id", "n_shingles", "keys")).alias("t")).select(
        F.col("t.doc_id").alias("id"), F.col("t.n_shingles").alias("n"), F.col("t.keys").alias("keys")), "copy-texts")
    each = texts.select("id", "n", F.explode("keys").alias("key"))
    crowds = each.groupBy("key").agg(F.count(F.lit(1)).alias("crowd")).filter("crowd > 1")
    shared = stored(each.join(crowds, "key"), "copy-buckets")
    crowded = shared.groupBy("id").agg(F.sum("crowd").alias("crowding"))
    ranked = stored(shared.join(crowded, "id"), "copy-ranked")
    leaders = ranked.groupBy("key").agg(F.max(F.struct("crowding", "id", "n")).alias("top"))
    led = stored(ranked.select("id", "n", "key").join(leaders, "key").filter(
        (F.col("id") != F.col("top.id")) & near_in_size("n", "top.n")).select("id", "top").distinct(), "copy-leaders")

    ids = stored(shared.select("id").distinct(), "copy-candidates")
    marks = stored(shingled(named.join(small_side(ids), F.col("doc_id") == F.col("id"), "left_semi")).dropDuplicates(["id"]),
                   "copy-marks")
    pairs = led.select(F.col("id").alias("a"), F.col("top.id").alias("b"))
    links = stored(similar(pairs, marks), "copy-links")
    roots = connected_components(links)

    def placed(rows: DataFrame) -> DataFrame:
        rows = rows.join(roots.select(F.col("node").alias("id"), "root"), "id", "left")
        return rows.withColumn("root", F.coalesce("root", "id"))

    # Texts of the buckets that still hold several groups, under their leaders.
    buckets = placed(ranked.join(leaders, "key").select("key", "id", "n", F.col("top.id").alias("top")))
    several = buckets.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    members = stored(buckets.join(several, "key", "left_semi").filter("id != top").select("id", "top", "n", "root").distinct(),
                     "copy-members")
    off = stored(deviations(members, marks).join(members, ["id", "top"]), "copy-deviations")
    each = off.select("top", "id", "root", F.size("off").alias("n_off"), F.explode("off").alias("mark"))
    # The text with the fewest deviations speaks for all that share one.
    speakers = each.groupBy("top", "mark").agg(
        F.count(F.lit(1)).alias("texts"), F.min(F.struct("n_off", "id", "root")).alias("by")).filter("texts > 1")
    shared = (each.join(speakers, ["top", "mark"]).groupBy("top", "id", "root", "by").agg(F.count(F.lit(1)).alias("common"))
              .groupBy("top", "id").agg(F.sum("common").alias("shared"), F.max(F.when(
                  F.col("root") != F.col("by.root"), F.struct("common", -F.col("by.n_off"), F.col("by.id").alias("id")))).alias("next")))
    members = stored(off.select("top", "id", "n", F.size("off").alias("off")).join(shared, ["top", "id"], "left")
                     .fillna(0, ["shared"]), "copy-members")
    nearest = members.filter("next IS NOT NULL").select(F.col("id").alias("a"), F.col("next.id").alias("b")).distinct()
    links = stored(links.union(similar(nearest, marks)), "copy-links")
    roots = connected_components(links)

    # What is left: all texts outside a leader's largest group against the others.
    left = placed(members.drop("next"))
    largest = (left.groupBy("top", "root").agg(F.count(F.lit(1)).alias("size"))
               .groupBy("top").agg(F.max(F.struct("size", "root")).alias("most"), F.count(F.lit(1)).alias("groups")))
    left = stored(left.join(largest.filter("groups > 1"), "top").withColumn("outside", F.col("root") != F.col("most.root"))
                  .drop("most", "groups"), "copy-left")
    one, other = (left.select("top", *[F.col(c).alias(f"{side}_{c}") for c in ("id", "n", "root", "off", "shared", "outside")])
                  for side in ("a", "b"))
    # Two texts differ at least in the deviations that they cannot share.
    differing = F.col("a_off") + F.col("b_off") - 2 * F.least("a_shared", "b_shared")
    last = (one.filter("a_outside").join(other, "top")
            .filter((F.col("a_root") != F.col("b_root")) & (~F.col("b_outside") | (F.col("a_id") < F.col("b_id")))
                    & near_in_size("a_n", "b_n")
                    & ((1 + SIMILARITY) * differing <= (1 - SIMILARITY) * (F.col("a_n") + F.col("b_n")) + 0.001))
            .select(F.least("a_id", "b_id").alias("a"), F.greatest("a_id", "b_id").alias("b")).distinct())
    roots = connected_components(links.union(similar(last, marks)))

    ids_of = found.select("doc_id", "text_key")
    same = found.groupBy("text_key").agg(F.min("doc_id").alias("id"))
    same = same.join(roots.select(F.col("node").alias("id"), "root"), "id", "left").select(
        "text_key", F.coalesce("root", "id").alias("group_id"))
    grouped = ids_of.join(same, "text_key").groupBy("doc_id").agg(F.min("group_id").alias("group_id"))
    return docs.select("doc_id").join(grouped, "doc_id", "left").select(
        "doc_id", F.coalesce("group_id", "doc_id").alias("group_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("group_id"), F.lit(True)))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies of every document."""
    return group_copies(read_table(spark, folder, "documents"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each group of near copies, and its columns as they were.

    Different texts that share a doc_id all stay.
    """
    kept = stored(group_copies(docs).filter("kept AND doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("_id")).count(),
                  "copy-kept")

    def rows(ids: DataFrame) -> DataFrame:
        return docs.join(small_side(ids), F.col("doc_id") == F.col("_id"), "left_semi")

    left = rows(kept.filter("count = 1")).unionByName(docs.filter("doc_id IS NULL"))
    repeated = kept.filter("count > 1")
    # Only rows that repeat an id need gathering.
    return left if repeated.isEmpty() else left.unionByName(rows(repeated).dropDuplicates(["doc_id", "text"]))
