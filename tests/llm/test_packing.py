"""Packing: exact token ids, gapless sequences, and a count near the lower bound."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from farebox.llm import packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Texts made up for the test: odd white space, special tokens, marks and capitals of several scripts.
TEXTS = [None, "", "Hello, world! it's THE end...", "a b\tc\x0bd ́x é. J̌ İstanbul ΣΣ. x1.5%",
         "<|endoftext|> don't ''s 're.. 日本語。 \U0001f600!!", "word " * 9000, "Straße, ÉTÉ! " * 50]


def test_word_ids_equal_whole_text_ids():
    words, direct = packing.WordTokenizer(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    assert words.plain
    texts = [t or "" for t in TEXTS]
    for text, ids in zip(texts, words.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == direct.encode(text, add_special_tokens=False).ids, text[:50]


def test_packed_pieces_are_whole_and_gapless(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS * 3)] + [(0, TEXTS[2], 1)],
                                 "doc_id long, text string, length int")
    rows = packing.pack_documents(docs, VOCABULARY).collect()
    direct, sequences, pieces = Tokenizer.from_file(VOCABULARY), defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    for i, text in enumerate(TEXTS * 3):
        ids = np.array([*direct.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want = [(k, at, len(ids[at:at + 4096]), zlib.crc32(ids[at:at + 4096].tobytes()))
                for k, at in enumerate(range(0, len(ids), 4096))]
        assert set(pieces[i]) >= set(want)
    assert len(sequences) <= -(-sum(r.length for r in rows) // 4096) + 1
    assert packing.pack_documents(docs.limit(0), VOCABULARY).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_slots_hold_every_piece_once(seed):
    rng = np.random.default_rng(seed)
    lengths, counts = np.unique(np.minimum(rng.lognormal(6, 1.2, 20_000).astype(int) + 1, 4096), return_counts=True)
    runs = packing.plan_slots(dict(zip(lengths.tolist(), counts.tolist())))
    for length, count in zip(lengths, counts):
        own = runs[runs[:, 0] == length]
        own = own[np.argsort(own[:, 1])]
        assert own[0, 1] == 0 and own[:, 2].sum() == count
        assert (own[1:, 1] == own[:-1, 1] + own[:-1, 2]).all()
    assert (runs[:, 3] + runs[:, 2]).max() <= -(-int(lengths @ counts) // 4096) * 1.002 + 2


def test_pricing_goes_on_while_it_saves_sequences():
    lengths = np.clip(np.random.default_rng(3).lognormal(7.2, 0.05, 20_000).astype(int), 1, 4096)
    histogram = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    runs = packing.plan_slots(histogram)
    first = packing.slots_after(histogram, packing.CAPACITY, packing.ROUNDS)[1]
    assert (runs[:, 3] + runs[:, 2]).max() < 0.995 * first
