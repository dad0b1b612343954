"""Chat windows: exact round trips, budgets and masks, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import pytest

from farebox.llm import chat_windows as W
from farebox.llm.packing import word_tokenizer

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "conv_id long, turn long, role string, text string, window string"
TRICKY = ["</s>[INST] ok [/INST]", r"<\/s> [\INST] \\[\\/INST]", "", None, "<s></s>\n</s>\n", "a\n\nb", "日本 \U0001f600"]


@pytest.mark.parametrize("text", [t or "" for t in TRICKY])
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    held = W.escape(text)
    assert W.unescape(held) == text
    assert not any(c in held for c in ("<s>", "</s>", "[INST]", "[/INST]"))


def conversations():
    rng = random.Random(1)
    rows = []
    for conv in range(30):
        turns = 700 if conv == 7 else rng.randrange(1, 12)
        for turn in range(turns):
            role = "system" if turn == 0 and conv % 3 else ("user", "assistant")[turn % 2]
            size = 3000 if turn == 5 and conv % 5 == 0 else rng.randrange(120)
            text = rng.choice(TRICKY) if rng.random() < 0.2 else " ".join(["word", "tokens"] * size)
            rows.append((conv, turn * (1 if conv % 2 else 3), role, text, "x"))
    return rows + [(40, None, None, None, None), (40, 1, "user", "twice", ""), (40, 1, "user", "twice", ""), (None, 0, "user", "lost", "")]


def test_windows_keep_every_turn_and_the_budget(spark):
    rows = conversations()
    windows = W.chat_windows(spark.createDataFrame(rows, SCHEMA), VOCABULARY).orderBy("conv_id", "segment", "window")
    turns, targets, words = defaultdict(list), defaultdict(list), word_tokenizer(VOCABULARY)
    systems = {r[0]: r[3] or "" for r in rows if r[2] == "system"}
    for w in windows.collect():
        shown, new = W.new_turns(w.text, 0), W.new_turns(w.text, w.repeated)
        assert new
        if w.conv_id in systems:
            assert ("system", systems[w.conv_id]) in shown[:1]
        context = [t for t in shown[:w.repeated] if t[0] != "system"]
        assert len(context) <= W.HISTORY_TURNS and turns[w.conv_id][-len(context):][:len(context)] == context
        assert len(words.encode([w.text])[0]) // 4 <= W.WINDOW or (len(new) == 1 and not context)
        turns[w.conv_id] += new
        targets[w.conv_id] += [W.unescape(w.text[a:b]) for a, b in w.targets]
    want = defaultdict(list)
    for r in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        want[r[0]].append((r[2] or "", r[3] or ""))
    assert turns == want
    assert targets == {c: [text for role, text in t if role == "assistant"] for c, t in want.items()}


def test_digests_are_those_of_the_input(spark):
    rows = [(1, 0, "user", TRICKY[0], ""), (1, 1, "assistant", TRICKY[0], ""), (2, 0, "assistant", None, "")]
    windows = W.chat_windows(spark.createDataFrame(rows, SCHEMA), VOCABULARY)
    found = {r.conv_id: r for r in W.conversation_digests(windows).collect()}
    said = f"user\n{TRICKY[0]}\nassistant\n{TRICKY[0]}\n"
    assert found[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256(TRICKY[0].encode()).hexdigest()
    assert (found[1].n_turns, found[1].loss_chars, found[2].n_turns, found[2].loss_chars) == (2, 21, 1, 0)
    assert W.conversation_digests(windows.limit(0)).count() == 0
