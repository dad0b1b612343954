"""Source divergence against a plain Python version, on documents made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from farebox.llm import source_divergence as D

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_divergence(docs, min_docs, top):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    found = []
    for lang in {g[0] for g in counts}:
        kept = [t for t, n in held[lang].items() if n >= min_docs]
        sources = {s: c for (g, s), c in counts.items() if g == lang}

        def p(count, kept=kept):
            whole = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 2) // whole for t in kept}

        shares, of_lang = {s: p(c) for s, c in sources.items()}, p(sum(sources.values(), Counter()))

        def f(a, b):
            return (a - b) ** 2 // (a + b)

        for s in sources:
            pairs = [(-sum(f(shares[s][t], shares[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(-f(shares[s][t], of_lang[t]), t) for t in kept if sources[s][t] and shares[s][t] > of_lang[t]]
            for part, rows, most in (("pair", pairs, None), ("term", terms, top)):
                found += [(lang, s, part, item, -v, r + 1) for r, (v, item) in enumerate(sorted(rows)[:most])]
    return found


@pytest.mark.parametrize("min_docs, top", [(1, 3), (4, 10), (1000, 10)])
def test_equals_plain_version(spark, min_docs, top):
    rng = random.Random(min_docs)
    words = [f"{a}{b}" for a in ("Wo", "é", "z", "日本", "ß", "Ya ") for b in "abcdefgh"]
    docs = [(rng.choice([" ", "\x00", "1-", "\n"]).join(rng.choices(words, [1 / (i + 1) for i in range(48)], k=rng.randrange(60))),
             rng.choice(["en", "fr"]), rng.choice(["a", "b", "c\U0001f600", None])) for _ in range(200)]
    docs += [(None, "en", "a"), ("", "de", "only"), ("x" * 50_000, "es", "a"), ("y " * 50_000, None, None), docs[0], docs[0]]
    df = spark.createDataFrame([(*d, 1, "") for d in docs], "text string, lang string, source string, count int, term string")
    found = [tuple(r) for r in D.source_divergence(df.repartition(7), min_docs, top).collect()]
    assert sorted(found) == sorted(plain_divergence(docs, min_docs, top))
    assert D.source_divergence(df.limit(0)).count() == 0


def test_skyband_drops_only_rows_that_enough_others_beat():
    rng = np.random.default_rng(2)
    rows = pd.DataFrame({"item": [f"t{i}" for i in range(300)], "count": rng.integers(1, 20, 300),
                         "total": rng.integers(20, 60, 300)})
    beaten = [sum(((rows["count"] >= r.count_) & (rows["total"] <= r.total) & (rows["item"] < r.item)))
              for r in rows.rename(columns={"count": "count_"}).itertuples()]
    assert sorted(D.skyband(rows, 4)["item"]) == sorted(rows["item"][np.array(beaten) < 4])


def test_shares_are_exact_for_very_large_counts():
    counts, total = np.array([10 ** 15, 3, 0]), np.array([3 * 10 ** 15] * 3)
    assert D.shares(counts, total).tolist() == [1 + 10 ** 9 * (c + 2) // (3 * 10 ** 15) for c in counts.tolist()]
