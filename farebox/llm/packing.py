"""Packing tokenized documents into sequences of a fixed length.

Only the histogram of piece lengths, at most one entry per possible length,
reaches the planner. It solves the configuration linear program (how often to
use each way of filling a sequence) by multiplicative weights: lengths carry
prices, a knapsack dynamic program finds the best-priced configurations, and
lengths already covered get cheaper. The rounded solution packs most pieces,
and best fit, again on counts, packs the rest. Pieces are then numbered within their
length and look up their place.
"""

from __future__ import annotations

import functools
import os
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.tables import read_table, stored
from farebox.session import ship_package

CAPACITY = 4096
END_ID = 1
#: Words whose token ids a task remembers at a time.
REMEMBERED_WORDS = 700_000
#: Punctuation that may close a word, and words that show how a tokenizer treats plain ones.
CLOSING = ".,;:!?#$%&*|"
PROBES = ("the", "Tokenization", "zxqvkwj", "re", "\u00fcberm\u00fctig", "Ni\u00f1o", "\u00c9t\u00e9", "\u65e5\u672c")
#: Byte-level vocabularies write bytes that are no printable Latin-1 character as letters from 256 on.
BYTE_LETTERS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
#: Pricing rounds of the first plan; each further plan doubles them, while that saves over ``WORTHWHILE`` of the sequences.
ROUNDS = 4
WORTHWHILE = 0.001


class WordTokenizer:
    """Token ids of texts, encoding each distinct word once.

    For tokenizers that drop white space, never join across it, and split
    letters and digits from the punctuation after them: the ids of a text are
    then those of its words and their closing punctuation, in order. Ids are
    little-endian 32-bit bytes.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        # Words of letters only may skip normalizing and splitting if that changes nothing.
        self.plain = all(self.by_model(w) == self.by_tokenizer([w])[0] for w in PROBES)
        self.ids: dict[str, bytes] = {}

    def by_model(self, word: str) -> bytes:
        """Ids of a word of letters for a lower-casing, byte-level vocabulary."""
        letters = word.lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(BYTE_LETTERS)
        return b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(letters)])

    def by_tokenizer(self, words: list[str]) -> list[bytes]:
        return [np.array(found.ids, "<u4").tobytes()
                for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def learn(self, words: list[str]) -> None:
        """Remember the ids of ``words``, none of which is known yet."""
        ids, whole, parts = self.ids, [], []
        for word in words:
            core = word.rstrip(CLOSING)
            if len(core) < len(word) and core and (core[-1].isalpha() or core[-1].isdecimal()):
                parts.append((word, core, word[len(core):]))
            elif self.plain and word.isalpha() and (word.isascii() or (
                    unicodedata.is_normalized("NFC", word) and "\u0130" not in word and "\u03a3" not in word)):
                ids[word] = self.by_model(word)
            else:
                whole.append(word)
        for at in range(0, len(whole), 10_000):
            ids.update(zip(whole[at:at + 10_000], self.by_tokenizer(whole[at:at + 10_000])))
        if parts:
            self.learn(list({x for part in parts for x in part[1:] if x not in ids}))
            for word, core, closing in parts:
                ids[word] = ids[core] + ids[closing]

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.ids) > REMEMBERED_WORDS:
            self.ids.clear()
        self.learn(list(set().union(*split).difference(self.ids)))
        return [b"".join(map(self.ids.__getitem__, words)) for words in split]


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker, kept between tasks."""
    return WordTokenizer(path)


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of each document's ids: doc_id, piece, start, length, ids_crc32.

    A null text counts as empty and still has its end id. Repeated rows give
    repeated pieces.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_tokenizer(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                rows = []
                for doc_id, ids in zip(part["doc_id"], words.encode(part["text"].tolist())):
                    ids += end
                    for piece, first in enumerate(range(0, len(ids), 4 * capacity)):
                        data = ids[first:first + 4 * capacity]
                        rows.append((doc_id, piece, first // 4, len(data) // 4, zlib.crc32(data)))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fill(lengths: np.ndarray, price: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Unbounded knapsack: the highest price of each total length, and its last item or -1."""
    value, pick = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    usable = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        n = usable[room]
        if n:
            total = value[room - lengths[:n]] + price[:n]
            pick[room] = best = int(total.argmax())
            value[room] = total[best]
    return value, pick


def configurations(lengths: np.ndarray, counts: np.ndarray, capacity: int, rounds: int):
    """Configurations and how often to use each, never more pieces than there are.

    ``lengths`` ascend. One pricing serves all lengths: for each, the best
    configuration that holds it.
    """
    cover = np.zeros(len(lengths))
    uses: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        price = lengths * np.exp(-np.minimum(cover * rounds / (1 + cover.min() * rounds), 50) * 0.1)
        _, pick = best_fill(lengths, price, capacity)
        step = counts / rounds
        for item in range(len(lengths)):
            chosen, room = [item], capacity - lengths[item]
            while room > 0 and pick[room] >= 0:
                chosen.append(int(pick[room]))
                room -= lengths[chosen[-1]]
            key = tuple(sorted(chosen))
            uses[key] = uses.get(key, 0.0) + step[item]
            np.add.at(cover, chosen, step[item] / counts[chosen])
    # Round: scaled down to what there is, at least one use while its pieces last, fullest first.
    left = counts.astype(np.int64)
    for key, times in sorted(uses.items(), key=lambda u: (capacity - lengths[list(u[0])].sum(), -u[1], u[0])):
        items, copies = np.unique(key, return_counts=True)
        whole = min(max(1, int(times / max(cover[items].max(), 1.0))), int((left[items] // copies).min()))
        if whole:
            left[items] -= whole * copies
            yield key, whole


def plan_slots(histogram: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where the pieces of each length go, as runs: length, first rank, count, first sequence, offset.

    Piece number ``rank`` of a length lies in the run that holds the rank, in
    sequence ``first sequence + rank - first rank``, at the run's offset.
    Pricing goes on until the sequences are full or more of it hardly saves any.
    """
    fewest = -(-sum(length * count for length, count in histogram.items()) // capacity)
    rounds = ROUNDS
    runs, sequences = slots_after(histogram, capacity, rounds)
    while sequences > fewest:
        rounds *= 2
        again, needed = slots_after(histogram, capacity, rounds)
        saved = sequences - needed
        if saved > 0:
            runs, sequences = again, needed
        if saved <= WORTHWHILE * sequences:
            break
    return runs


def slots_after(histogram: dict[int, int], capacity: int, rounds: int) -> tuple[np.ndarray, int]:
    """The runs of ``plan_slots`` after some pricing rounds, and how many sequences they fill."""
    left = dict(histogram)
    done = dict.fromkeys(histogram, 0)
    runs: list[tuple[int, int, int, int, int]] = []
    sequences = 0
    open_runs: dict[int, list[tuple[int, int]]] = {}  # free room: (first sequence, count)

    def put(length: int, count: int, first: int, offset: int) -> None:
        runs.append((length, done[length], count, first, offset))
        done[length] += count
        left[length] -= count

    lengths = np.array(sorted(histogram))
    if len(lengths):
        counts = np.array([histogram[x] for x in lengths.tolist()], float)
        for key, times in configurations(lengths, counts, capacity, rounds):
            offset = 0
            for item in key:
                put(int(lengths[item]), times, sequences, offset)
                offset += int(lengths[item])
            if offset < capacity:
                open_runs.setdefault(capacity - offset, []).append((sequences, times))
            sequences += times
    rooms = np.zeros(capacity + 1, bool)
    rooms[list(open_runs)] = True
    for length in reversed(lengths.tolist()):
        while left[length]:
            fitting = np.flatnonzero(rooms[length:])
            if len(fitting):
                room = int(fitting[0]) + length
                first, count = open_runs[room].pop()
                rooms[room] = bool(open_runs[room])
            else:
                room, first, count = capacity, sequences, -(-left[length] // (capacity // length))
                sequences += count
            used = min(count, left[length])
            put(length, used, first, capacity - room)
            for free, start, n in ((room - length, first, used), (room, first + used, count - used)):
                if free and n:
                    open_runs.setdefault(free, []).append((start, n))
                    rooms[free] = True
    return np.array(runs, np.int64).reshape(-1, 5), sequences


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with sequence_id and offset; sequences have no gaps.

    Pass a stored table: it is read three times. Pieces of one length are
    numbered in as many hashed groups as there are shuffle partitions, so that
    a length shared by most rows is spread over all tasks.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = plan_slots(histogram, capacity)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    groups = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("_group").rowsBetween(
        Window.unboundedPreceding, -1))
    starts = grouped.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("n")).select(
        "length", "_group", F.coalesce(before, F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32"))
    ranked = grouped.withColumn("_rank", within - 1).join(starts, ["length", "_group"]).select(
        *pieces.columns, (F.col("_rank") + F.col("_before")).alias("rank"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        span = np.int64(1) << 40
        starts_at = runs[:, 0] * span + runs[:, 1]
        for batch in batches:
            rank = batch.pop("rank").to_numpy()
            run = runs[np.searchsorted(starts_at, batch["length"].to_numpy() * span + rank, "right") - 1]
            yield batch.assign(sequence_id=run[:, 3] + rank - run[:, 1], offset=run[:, 4])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInPandas(place, f"{columns}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Every document of ``docs`` packed; ``tokenizer`` defaults to the 49k word vocabulary in TOKENIZER_DIR."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ship_package(docs.sparkSession)
    return pack(stored(cut_pieces(docs, path), "token-pieces"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in the packed sequences."""
    return pack_documents(read_table(spark, folder, "documents"))
