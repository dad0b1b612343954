"""Removed strings against a plain count of all 400-byte strings. Texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from farebox.llm import repeated_text


def expected(texts):
    counts = Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    for data in texts:
        gone = bytearray(len(data))
        for i in range(len(data) - 399):
            if counts[data[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), runs


def test_removed_bytes_equal_plain_count(spark):
    rng = random.Random(4)

    def prose(n):
        return "".join(rng.choice("abcdefgh éß") for _ in range(n))

    passage, base = prose(700), prose(3000)
    texts = [None, "", "short", "a" * 399, "b" * 400, "c" * 401, "xyz" * 500, base, base[:1200] + "#" + base[1200:],
             base[500:1500], prose(350) + passage[200:], prose(900), prose(500)] + ["word " * 300] * 3
    texts += [prose(rng.randrange(300)) + passage[rng.randrange(60):rng.randrange(560, 700)] + prose(rng.randrange(300))
              for _ in range(25)]
    texts += [base[:k] + "-" + base[k + 1:] for k in (100, 101, 900, 1650, 2990)]
    docs = spark.createDataFrame([(i if i else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, anchor int")
    got = {r.doc_id: r for r in repeated_text.remove_repeats(docs).collect()}
    assert len(got) == len(texts)
    for i, want in enumerate(expected([(t or "").encode() for t in texts])):
        r = got[i if i else None]
        assert (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) == want, i
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0


def test_second_hash_tells_strings_apart_that_the_first_confuses():
    # Strings of this pattern and its inverse have equal polynomial hashes modulo any power of two up to 2 ** 64.
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    data = np.array([97 + b for b in bits] + [98 - b for b in bits], np.uint8)
    start, end = np.array([0, 2048]), np.array([2048, 4096])
    first, second = (kind(data)(start, end) for kind in (repeated_text.Spans, repeated_text.Proofs))
    assert first[0] == first[1] and second[0] != second[1]
    twice = np.concatenate((data[:500], data[:500]))
    same = repeated_text.Proofs(twice)(np.array([3, 503]), np.array([403, 903]))
    assert same[0] == same[1]
