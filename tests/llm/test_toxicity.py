"""Held-out accuracy, marginals against enumeration, and odd rows. The toxic words are made up."""

from __future__ import annotations

import itertools
import random

import numpy as np

from farebox.llm import toxicity


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5])
    emission, move = rng.normal(0, 1.5, 9), np.exp(rng.normal(0, 1, (2, 2)))
    chains = toxicity.Chains(lengths)
    laid = np.empty(9)
    laid[chains.place] = emission
    ahead, behind = chains.odds(laid, move)
    odds = (ahead * behind)[chains.place]
    at = 0
    for n in lengths:
        total = np.zeros((n, 2))
        for states in itertools.product((0, 1), repeat=int(n)):
            p = np.exp(sum(e for e, s in zip(emission[at:at + n], states) if s))
            p *= np.prod([move[a, b] for a, b in zip(states, states[1:])])
            for i, s in enumerate(states):
                total[i, s] += p
        np.testing.assert_allclose(odds[at:at + n], total[:, 1] / total[:, 0] if n else [])
        at += n


def test_learns_words_and_their_forms(spark):
    rng = random.Random(2)
    words, bad = [f"wort{i:03d}" for i in range(300)], ["grimble", "snorkaz", "flubberd"]

    def text(toxic):
        found = [rng.choice(words) for _ in range(rng.randrange(20, 120))]
        for _ in range(3 * toxic):
            found.insert(rng.randrange(len(found)), rng.choice(bad) + rng.choice(["", "en", "ix", "!"]))
        return " ".join(found)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    model = toxicity.fit(spark.createDataFrame(rows, "key long, text string, toxic int"))
    new = [(i, text(i % 2), i % 2) for i in range(300)] + [(900, None, 0), (901, "", 0), (901, "Grimblest", 1)]
    got = toxicity.score_texts(spark.createDataFrame(new, "doc_id long, text string, score int"), model).collect()
    assert len(got) == len(new) and all(0 <= r.score <= 1 for r in got)
    right = sum((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in got if r.doc_id < 900)
    assert right >= 290
    assert all(r.score < 0.5 and not r.spans for r in got if r.doc_id == 900)
    one = next(r for r in got if r.doc_id == 1)
    assert all(any(b in new[1][1][s.start:s.end] for b in bad) for s in one.spans) and one.spans


def test_sampling_keeps_the_share_of_toxic_documents(spark, monkeypatch):
    """A word of every toxic document and of more clean ones than that proves nothing."""
    monkeypatch.setattr(toxicity, "TRAIN_ROWS", 400)
    rng = random.Random(3)
    rows = []
    for i in range(12_000):
        toxic = int(i % 25 == 0)
        found = [f"wort{rng.randrange(300)}" for _ in range(20)]
        rows.append((i, " ".join(found + ["grimble"] * (toxic or rng.random() < 0.06)), toxic))
    model = toxicity.fit(spark.createDataFrame(rows, "key long, text string, toxic int"))
    scores, _ = model.score([text for _, text, _ in rows if "grimble" in text], toxicity.Weights(model.weights, model.bias))
    assert 0.2 < scores.mean() < 0.5


def test_without_labels_nothing_is_toxic(spark):
    model = toxicity.fit(spark.createDataFrame([], "key long, text string, toxic int"))
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert toxicity.score_texts(docs, model).first().score < 0.5
    assert toxicity.score_texts(docs.limit(0), model).count() == 0
