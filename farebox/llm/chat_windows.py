"""Formatting conversations as training windows of a token budget.

A window holds whole turns. Prefix sums of the turns' tokens find how many fit.
It opens with turns that were shown before: the conversation's system turn and
a little history. Only the texts of assistant turns that are new in a window
are targets, so each is learnt once.

A turn is written as ``[INST]role[/INST]text</s>`` and a line break. These
control strings get a backslash wherever a role or text holds them, and lose it
again on reading, so any text survives.

Conversations are cut into segments by turn number and each segment is
formatted by itself, so a very long conversation spreads over all tasks. The
last turns of a segment are repeated in the next as history.
"""

from __future__ import annotations

import hashlib
import os
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate, groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.packing import word_tokenizer
from farebox.session import ship_package

WINDOW = 1024
#: History repeats at most this many turns and tokens.
HISTORY_TURNS = 2
HISTORY_TOKENS = 256
#: Turn numbers in a segment.
SEGMENT = 256

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>\n"
CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
ESCAPED = re.compile(r"([<\[])\\(\\*)(/?(?:s>|INST\]))")
WINDOWS = "conv_id long, segment long, window int, text string, repeated int, targets array<array<int>>"


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def spans(tokens: list[int], shown: int, system: int | None, window: int) -> Iterator[tuple[list[int], int, int]]:
    """Windows over turns as (turns repeated before it, first new turn, end).

    The first ``shown`` turns were new in an earlier segment; ``system`` is the
    place of the system turn. A turn over the budget gets a window of its own, with the system turn.
    """
    before = [0, *accumulate(tokens)]
    start = shown
    while start < len(tokens):
        head = [system] if system is not None and system < start else []
        room = window - sum(tokens[i] for i in head) - tokens[start]
        first = max(bisect_left(before, before[start] - min(HISTORY_TOKENS, max(room, 0))), start - HISTORY_TURNS,
                    system + 1 if head else 0)
        context = [*head, *range(first, start)]
        room = window - sum(tokens[i] for i in context)
        end = max(start + 1, bisect_right(before, before[start] + room) - 1)
        yield context, start, end
        start = end


def format_segment(turns: list[tuple], window: int) -> Iterator[tuple[str, int, list[list[int]]]]:
    """Text, number of repeated turns and target offsets of each window.

    ``turns`` are (role, text, formatted turn, tokens, whether shown before).
    """
    system = next((i for i, t in enumerate(turns) if t[0] == "system"), None)
    for context, start, end in spans([t[3] for t in turns], sum(t[4] for t in turns), system, window):
        parts, targets = [turns[i][2] for i in context], []
        at = sum(map(len, parts))
        for role, _, formatted, _, _ in turns[start:end]:
            parts.append(formatted)
            at += len(formatted)
            if role == "assistant":
                targets.append([at - len(formatted) + len(OPEN + role + CLOSE), at - len(END)])
        yield "".join(parts), len(context), targets


def segments(conversations: DataFrame) -> DataFrame:
    """Turns with their segment, and copies of those that later segments repeat.

    kind is 0 for the system turn and 1 for history of an earlier segment, 2 for own turns.
    """
    turns = conversations.filter("conv_id IS NOT NULL").select(
        "conv_id", F.floor(F.coalesce("turn", F.lit(0)) / SEGMENT).alias("segment"), F.lit(2).alias("kind"), "turn",
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    history = turns.filter((F.pmod("turn", F.lit(SEGMENT)) >= SEGMENT - HISTORY_TURNS) & (F.col("role") != "system"))
    last = turns.groupBy("conv_id").agg(F.max("segment").alias("last"))
    systems = (turns.filter("role = 'system'").groupBy("conv_id").agg(F.min(F.struct("turn", "text", "segment")).alias("s"))
               .join(last.filter("last > 0"), "conv_id").filter("last > s.segment")
               .select("conv_id", F.explode(F.sequence(F.col("s.segment") + 1, "last")).alias("segment"),
                       F.lit(0).alias("kind"), "s.turn", F.lit("system").alias("role"), "s.text"))
    return turns.union(systems).union(history.withColumn("segment", F.col("segment") + 1).withColumn("kind", F.lit(1)))


def chat_windows(conversations: DataFrame, tokenizer: str | None = None, window: int = WINDOW) -> DataFrame:
    """Windows of ``conversations`` (conv_id, turn, role, text), in order of segment and window.

    ``text`` starts with ``repeated`` turns shown before; ``targets`` are the
    offsets [start, end) of the texts to learn. ``tokenizer`` is a file and
    defaults to the 49k word vocabulary in TOKENIZER_DIR.

    Turns go by number, null first; equal numbers by role and text, and
    repeated rows stay. A null role or text counts as empty, rows without
    conv_id are left out, an empty table gives no rows and other columns are
    ignored. Texts are never cut: a turn over the budget has a window to itself.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ship_package(conversations.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        words = word_tokenizer(path)
        for batch in batches:
            formatted = [f"{OPEN}{escape(r)}{CLOSE}{escape(t)}{END}" for r, t in zip(batch["role"], batch["text"])]
            tokens = [len(ids) // 4 for ids in words.encode(formatted)]
            yield from zip(batch["conv_id"], batch["segment"], batch["role"], batch["text"], formatted, tokens,
                           batch["kind"] < 2)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for (conv_id, segment), turns in groupby(read(batches), itemgetter(0, 1)):
            for number, found in enumerate(format_segment([t[2:] for t in turns], window)):
                rows.append((conv_id, segment, number, *found))
            if len(rows) >= 1000:
                yield pd.DataFrame(rows, columns=COLUMNS)
                rows = []
        yield pd.DataFrame(rows, columns=COLUMNS)

    turns = segments(conversations).repartition("conv_id", "segment").sortWithinPartitions(
        "conv_id", "segment", "kind", "turn", "role", "text")
    return turns.select("conv_id", "segment", "kind", "role", "text").mapInPandas(build, WINDOWS)


COLUMNS = [c.split()[0] for c in WINDOWS.split(", ")]


def new_turns(text: str, repeated: int) -> list[tuple[str, str]]:
    """Role and text of the turns that a window shows for the first time."""
    turns = (turn[len(OPEN):].split(CLOSE, 1) for turn in text.split(END)[repeated:-1])
    return [(unescape(role), unescape(said)) for role, said in turns]


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What each conversation says and teaches, read back from its windows.

    turns_sha256 covers role, line break, text and line break of every turn,
    loss_sha256 all targets without anything between. A conversation streams through one
    task, window by window, since its digests need the order; only one batch of windows is in memory.
    """
    ship_package(windows.sparkSession)
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(*[batch[c] for c in ("conv_id", "text", "repeated", "targets")]))
        found = []
        for conv_id, own in groupby(rows, itemgetter(0)):
            turns_hash, loss_hash, turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, text, repeated, targets in own:
                chars += len(text)
                for role, said in new_turns(text, repeated):
                    turns += 1
                    turns_hash.update(f"{role}\n{said}\n".encode())
                for start, end in targets:
                    target = unescape(text[start:end])
                    loss_chars += len(target)
                    loss_hash.update(target.encode())
            found.append((conv_id, turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), chars))
        yield pd.DataFrame(found, columns=[c.split()[0] for c in schema.split(", ")])

    return (windows.select("conv_id", "segment", "window", "text", "repeated", "targets").repartition("conv_id")
            .sortWithinPartitions("conv_id", "segment", "window").mapInPandas(digest, schema))
