"""Removal of long strings that occur more than once in a corpus.

Suffixes need comparing only to their first ``LENGTH`` bytes, so the order of
suffixes reduces to equality of prefix hashes. Sorting every suffix of a
corpus would move many times its size; here each suffix is filed under an
anchor, the smallest-hashing short string within its first ``LENGTH`` bytes,
which equal suffixes share. Neighbouring suffixes with one anchor are settled
together by prefix polynomial hashes:

* the string that covers them all occurs twice: all of them repeat;
* the string that they have in common occurs once: none of them repeats;
* otherwise the range is split, like a binary search, down to one suffix.

Each step counts hashes, so a passage found in very many documents is no hot
group. Strings count as equal only if a second hash of another kind, modulo a
prime, agrees as well.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.near_copies import ODD, constants, mixed, powers
from farebox.llm.tables import read_table, small_side, stored
from farebox.session import ship_package

#: Bytes of a repeated string, bytes of an anchor, and widths of the ranges of suffixes.
LENGTH, ANCHOR = 400, 64
WIDTHS = (49, 7, 1)
#: Documents with repeats up to which their list is broadcast.
LISTED = 100_000
LOW = np.uint64(2**32 - 1)
#: Modulus and base of the second hash.
PRIME, BASE = 2**31 - 1, 1_103_515_245

SUFFIXES = "doc_id long, text_key long, anchor int, lo int, hi int, core long, whole long, proof int, silent boolean"


class Spans:
    """Hashes of any substrings of ``data`` in constant time each."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(1 << max(14, len(data).bit_length()))
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum(constants()[0][data] * up[:len(data)])))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])


@functools.lru_cache(4)
def prime_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a base and of its inverse modulo ``PRIME``."""
    found = []
    for base in (BASE, pow(BASE, -1, PRIME)):
        row = np.ones(1, np.uint64)
        while len(row) < size:
            row = np.concatenate((row, row * np.uint64(pow(base, len(row), PRIME)) % np.uint64(PRIME)))
        found.append(row)
    return tuple(found)


class Proofs:
    """Second hashes of any substrings of ``data``, with nothing in common with those of ``Spans``."""

    def __init__(self, data: np.ndarray):
        up, self.down = prime_powers(1 << max(14, len(data).bit_length()))
        terms = (data.astype(np.uint64) + np.uint64(1)) * up[:len(data)] % np.uint64(PRIME)
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum(terms)))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return ((self.sums[end] - self.sums[start]) % np.uint64(PRIME) * self.down[start] % np.uint64(PRIME)).astype(np.int32)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours, by running minima within blocks."""
    blocks = np.full(-(-len(values) // width) * width, np.uint64(2**64 - 1))
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def with_range(found: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    return mixed(found + (lo * 512 + hi + 1).astype(np.uint64) * ODD)


def anchored(data: np.ndarray) -> dict[str, np.ndarray]:
    """Suffixes of ``data`` by anchor: those that start ``lo`` to ``hi`` bytes before it."""
    spans, places = Spans(data), np.arange(len(data) - ANCHOR + 1)
    grams = spans(places, places + ANCHOR)
    anchors = (sliding_min(grams & ~LOW | places.astype(np.uint64), LENGTH - ANCHOR + 1) & LOW).astype(np.int64)
    cuts = np.flatnonzero(np.diff(anchors)) + 1
    first, last = np.concatenate(([0], cuts)), np.concatenate((cuts - 1, [len(anchors) - 1]))
    anchor = anchors[first]
    lo, hi = anchor - last, anchor - first
    return {"anchor": anchor, "lo": lo, "hi": hi, "core": grams[anchor].view(np.int64),
            "whole": with_range(spans(first, last + LENGTH), lo, hi).view(np.int64),
            "proof": Proofs(data)(first, last + LENGTH)}


def suffix_ranges(docs: DataFrame) -> DataFrame:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                out = []
                for doc_id, key, text in batch.iloc[at:at + 1000].itertuples(index=False):
                    if len(data := text.encode()) >= LENGTH:
                        out.append(pd.DataFrame({"doc_id": doc_id, "text_key": key} | anchored(
                            np.frombuffer(data, np.uint8)) | {"silent": False}))
                if out:
                    yield pd.concat(out)

    return docs.select("doc_id", "text_key", "text").mapInPandas(rows, SUFFIXES)


def settle(rows: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """Ranges that repeat as a whole, and those to split further.

    A range that repeats goes on, silently, where others with the same core
    are still open: they may match a part of it.
    """
    alike = rows.groupBy("core", "whole", "proof").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("silent", "doc_id", "text_key", "anchor", "lo", "hi")).alias("one"))
    cores = alike.groupBy("core").agg(
        F.count(F.lit(1)).alias("kinds"), F.max("n").alias("most"),
        F.max((F.col("n") == 1) & ~F.col("one.silent")).alias("open")).filter("kinds > 1 OR most > 1")
    live = stored(alike.join(cores, "core"), f"{label}-live")
    twice = live.filter("n > 1").select("core", "whole", "proof")
    repeated = stored(rows.filter("NOT silent").join(twice, ["core", "whole", "proof"]).select(
        "doc_id", "text_key", (F.col("anchor") - F.col("hi")).alias("start"),
        (F.col("anchor") - F.col("lo") + LENGTH).alias("end")), f"{label}-repeats")
    split = live.filter("kinds > 1 AND open").select("one.*", (F.col("n") > 1).alias("known")).select(
        "doc_id", "text_key", "anchor", "lo", "hi", (F.col("silent") | F.col("known")).alias("silent"))
    return repeated, split


def contexts(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """The bytes that each range's suffixes cover, with the anchor's place in them."""
    lists = stored(ranges.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("anchor", "lo", "hi")).alias("ranges")),
                   "suffix-lists")

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, key, text, ranges in batch.itertuples(index=False):
                data = text.encode()
                out += [(doc_id, key, r["anchor"], r["hi"], data[r["anchor"] - r["hi"]:r["anchor"] - r["lo"] + LENGTH])
                        for r in ranges]
            yield pd.DataFrame(out, columns=["doc_id", "text_key", "anchor", "before", "data"])

    return docs.select("doc_id", "text_key", "text").join(small_side(lists, LISTED), ["doc_id", "text_key"]).mapInPandas(
        rows, "doc_id long, text_key long, anchor int, before int, data binary")


def split_ranges(ranges: DataFrame, around: DataFrame, width: int) -> DataFrame:
    """``ranges`` cut at multiples of ``width``, with the hashes of the parts."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                lo, hi = part["lo"].to_numpy(np.int64), part["hi"].to_numpy(np.int64)
                pieces = hi // width - lo // width + 1
                of = np.repeat(np.arange(len(part)), pieces)
                grid = (np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces) + lo[of] // width) * width
                low, high = np.maximum(grid, lo[of]), np.minimum(grid + width - 1, hi[of])
                sizes = part["data"].map(len).to_numpy()
                anchor = (np.cumsum(sizes) - sizes + part["before"].to_numpy(np.int64))[of]
                data = np.frombuffer(b"".join(part["data"]), np.uint8)
                spans = Spans(data)
                last = np.minimum(grid + width - 1, LENGTH - ANCHOR)
                out = part[["doc_id", "text_key", "anchor"]].iloc[of]
                yield out.assign(
                    lo=low, hi=high, core=with_range(spans(anchor - grid, anchor - last + LENGTH), grid, last).view(np.int64),
                    whole=with_range(spans(anchor - high, anchor - low + LENGTH), low, high).view(np.int64),
                    proof=Proofs(data)(anchor - high, anchor - low + LENGTH), silent=part["silent"].to_numpy()[of])

    keys = ["doc_id", "text_key", "anchor"]
    return ranges.join(around, keys).select(*keys, "lo", "hi", "silent", "before", "data").mapInPandas(rows, SUFFIXES)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id, text_key and the byte ranges covered by repeated strings. ``docs`` has both keys and text."""
    rows = stored(suffix_ranges(docs), "suffix-ranges")
    repeated, split = settle(rows, "suffixes")
    split = stored(split, "suffix-splits")
    around = stored(contexts(docs, split), "suffix-contexts").distinct()
    for width in WIDTHS:
        rows = stored(split_ranges(split, around, width), "suffix-parts")
        more, split = settle(rows, "suffix-parts")
        repeated = repeated.union(more)
    return repeated.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, kept (the remaining bytes), n_bytes, n_removed and n_spans of every row of ``docs``.

    Every byte within a string of ``LENGTH`` bytes that also starts elsewhere,
    in this or another row, is removed. A null text counts as empty. Repeated
    rows remove each other. A null doc_id is returned as null. Other columns
    are ignored.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), F.col("doc_id").isNull().alias("unnamed"),
                        F.xxhash64("text").alias("text_key"), text.alias("text"))
    spans = small_side(stored(repeated_spans(keyed), "repeated-spans"), LISTED)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, unnamed, text, spans in batch.itertuples(index=False):
                data, parts, end, removed, runs = text.encode(), [], 0, 0, 0
                ordered = sorted((s["start"], s["end"]) for s in spans) if spans is not None else []
                for start, stop in ordered:
                    if start > end or not runs:
                        parts.append(data[end:start])
                        runs += 1
                        end = start
                    removed += max(0, stop - end)
                    end = max(end, stop)
                out.append((None if unnamed else doc_id, b"".join([*parts, data[end:]]), len(data), removed, runs))
            yield pd.DataFrame(out, columns=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"]).astype({"doc_id": "Int64"})

    return keyed.join(spans, ["doc_id", "text_key"], "left").select("doc_id", "unnamed", "text", "spans").mapInPandas(
        rows, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated strings leaves of every document."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
