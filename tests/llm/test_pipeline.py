"""The stages in order, over made-up documents with copies, junk and a made-up token."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(6)
    texts = [" ".join(rng.choice([*["the", "and", "of"] * 20, *(f"word{i}" for i in range(200))]) for _ in range(150)) + " the and of"
             for _ in range(60)]
    texts[1] = texts[0]
    texts[2] += " token=abcdefabcdefabcdefabcdef"
    texts[3], texts[4] = "too short", None
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", None) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_out = stage(spark, docs, str(tmp_path))
        assert docs_out.columns == docs.columns
        docs_out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        left[name] = docs.collect()
    assert {r.doc_id for r in left["quality"]} == set(range(60)) - {3, 4}
    assert {r.doc_id for r in left["near_copies"]} == set(range(60)) - {1, 3, 4}
    assert next(r.text for r in left["secrets"] if r.doc_id == 2).endswith("[secret]")
    assert max(Counter(r.doc_id for r in left["mix"]).values()) <= 3
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in left["mix"]}
