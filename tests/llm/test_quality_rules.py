"""Quality measures against a plain Python version."""

from __future__ import annotations

import re

from farebox.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Texts made up for the test: empty, odd white space, repeats, symbols, non-Latin letters.
TEXTS = [None, "", " \n\t", "one", "a b c d e f g h", "a b c d e f g h " * 3, "x " * 9,
         "der Hund und die Katze\n" * 4 + "Ende.", "# $ % a|b <c> & * é ü \x0b z",
         "w1 w2 w3 w4 w5 w6 w7 w8 w9 w1 w2 w3 w4 w5 w6 w7 w8 x " + " ".join(f"v{i}" for i in range(40)),
         " ".join(f"word{i % 700}" for i in range(20_000)),
         "The cat sat on the mat and it was glad that the sun was out for once in a long while there.\n\n \n"]


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    seen, repeated = {}, set()
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i:i + 8]), []).append(i)
    for places in seen.values():
        if len(places) > 1:
            repeated |= {p + k for p in places for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_measures_equal_plain_python(spark):
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(TEXTS)] * 2,
                                 "doc_id long, text string, kept boolean")
    m = "measures"
    rows = quality_rules.judge(docs).select(
        "text", f"{m}.n_words", f"{m}.word_chars", f"{m}.n_symbols", f"{m}.lines.n_dup_lines",
        f"{m}.n_repeat_words", "base_failed", "kept").collect()
    assert len(rows) == 2 * len(TEXTS)
    for row in rows:
        assert tuple(row)[1:7] == expected(row.text), row.text
        assert not (row.base_failed and row.kept)


def test_keeps_prose_and_rejects_junk(spark):
    prose = "It was the best of days and the worst of nights, so we went to the sea with all of them there."
    docs = spark.createDataFrame(
        [(1, prose, 5), (2, " ".join(w + "###" for w in prose.split()), 5),
         (3, " ".join(w.upper() + "!!" for w in prose.split()), 5), (4, None, None)],
        "doc_id long, text string, measures int")
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert [tuple(r) for r in kept.collect()] == [(1, prose, 5)]
    assert quality_rules.keep_good(docs.limit(0)).count() == 0
