"""Source mixing: water-filled targets against plain Python, closeness, balance and repeatability."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from farebox.llm import source_mix


def water_fill(sizes):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    left, capped = float(sum(sizes.values())), {}
    while True:
        free = [s for s in names if s not in capped]
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > 3 * sizes[s]]
        if not over:
            return capped | share
        for s in over:
            capped[s] = 3.0 * sizes[s]
            left -= capped[s]


def test_mix_meets_targets(spark, tmp_path):
    rows = [(i, " ".join(["w"] * (1 + i % 37)), ["a", "b", "é", "c", None][(i * i) % 5 if i % 3 else 0])
            for i in range(3000)] + [(9000, None, "a"), (9001, "x y", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = source_mix.document_mix(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    source = {r[0]: r[2] for r in rows}
    sizes, taken, shards = Counter(), Counter(), Counter()
    for r in got:
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        assert r.taken <= 3 * r["size"] and r.taken == r["size"] * len(r.shards)
        assert None not in r.shards
        shards.update(r.shards)
    want = water_fill(sizes)
    for r in got:
        assert r.source_size == sizes[source[r.doc_id]]
        assert abs(r.target - want[source[r.doc_id]]) < 1e-6 * r.source_size + 1e-6
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 2
    assert len(shards) == 2 ** source_mix.LEVELS
    again = source_mix.document_mix(spark, str(tmp_path)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_mixed_rows_keep_their_columns(spark):
    docs = spark.createDataFrame([(i, "a b c", "s" if i % 2 else "t", "x") for i in range(50)],
                                 "doc_id long, text string, source string, size string")
    mixed = source_mix.mixed(docs)
    assert mixed.columns == docs.columns
    seen = defaultdict(int)
    for r in mixed.collect():
        seen[r.doc_id] += 1
    assert max(seen.values()) <= 3 and abs(sum(seen.values()) - 50) <= 2
    assert source_mix.mixed(docs.limit(0)).count() == 0
    assert source_mix.mixed(docs.withColumn("text", F.lit(None).cast("string"))).columns == docs.columns


def test_long_documents_do_not_spoil_targets(spark):
    # Every source has a document about as long as all its others together.
    rows = [(i, " ".join(["w"] * (1 + i * 7 % 90)), f"s{i % 6}") for i in range(600)]
    rows += [(1000 + i, "w " * 4500, f"s{i}") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sources = defaultdict(list)
    for r in source_mix.take(source_mix.sized(docs)).collect():
        sources[r.source].append(r)
    assert len(sources) == 6
    for rows in sources.values():
        missing = rows[0].target - sum(r["size"] * len(r.copies) for r in rows)
        most = max(len(r.copies) for r in rows)
        # What is missing is shorter than any document that could still be added.
        assert -1 <= missing < min([r["size"] for r in rows if len(r.copies) < most], default=1) + 1


def test_shards_grow_with_the_words():
    assert [source_mix.levels_for(n) for n in (0, 10**6, 10**10, 10**13)] == [6, 6, 9, 19]
