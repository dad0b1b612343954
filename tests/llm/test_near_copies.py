"""Near copies against a brute-force comparison of all pairs. Texts are made up."""

from __future__ import annotations

import random
import re

from farebox.llm import near_copies
from farebox.llm.near_copies import shingles, similarity


def ordered_share(a, b):
    """Longest common subsequence of word shingles over all shingles, by the plain recurrence."""
    def cut(text):
        words = re.findall(r"\w+", text.lower())
        return [tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))]

    a, b = cut(a), cut(b)
    row = [0] * (len(b) + 1)
    for x in a:
        previous = row[:]
        for j, y in enumerate(b):
            row[j + 1] = previous[j] + 1 if x == y else max(previous[j + 1], row[j])
    return row[-1] / (len(a) + len(b) - row[-1])


def made_texts():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for group in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.randrange(60, 200))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(1, 30 if group == 3 else 5)):
            copy = base[:]
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    return texts


def test_similarity_equals_plain_recurrence():
    texts = made_texts()[:25]
    for a in texts:
        for b in texts:
            want = ordered_share(a, b)
            got = similarity(shingles(a), shingles(b))
            assert abs(got - want) < 1e-9 if want >= near_copies.SIMILARITY else got < near_copies.SIMILARITY


def test_groups_equal_brute_force(spark):
    texts = made_texts()
    root = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j in range(i):
            if ordered_share(a, texts[j]) >= 0.8:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    extra = [(900, None), (901, ""), (902, None), (903, "..."), (904, "Hello"), (905, "hello!"), (None, texts[0]), (3, texts[3])]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)] + [(*e, 0) for e in extra],
                                 "doc_id long, text string, id long")
    rows = near_copies.group_copies(docs).collect()
    assert len(rows) == len(texts) + len(extra)
    got = {r.doc_id: r.group_id for r in rows}
    assert [got[i] for i in range(len(texts))] == root
    assert [got[i] for i in (900, 901, 902, 903, 904, 905, None)] == [900, 901, 902, 903, 904, 904, None]
    left = near_copies.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == sorted({*root, 900, 901, 902, 903, 904})
    assert near_copies.group_copies(docs.limit(0)).count() == 0


def test_different_texts_of_one_id_all_stay(spark):
    # Made-up rows: id 1 names two texts, one of them a copy of document 2.
    rows = [(1, "one text " * 9), (1, "quite another one " * 9), (2, "one text " * 9), (3, "one text " * 9), (1, "one text " * 9)]
    left = near_copies.drop_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, left.collect())) == sorted([rows[0], rows[1], rows[2]])
