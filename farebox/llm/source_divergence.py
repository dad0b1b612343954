"""How the vocabulary of each source departs from its language's other sources.

The words of each language that at least ``MIN_DOCS`` of its documents hold are its
terms. A source gives every term a smoothed share in billionths. Two shares p and q
differ by floor((p - q)^2 / (p + q)), summed over all terms between two sources.

Terms with the same counts in the same sources add the same differences, so only
distinct count patterns, weighted by how many terms have them, are compared.

The terms that a source overuses most are found without ranking all of them.
The difference grows with the source's count and shrinks with the language's,
and earlier terms win ties. A term that k others beat in all three cannot be among
the first k. Each partition keeps only what fewer than k others beat (a skyband), the
skybands are merged, and the rest is ranked exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.tables import read_table, stored
from farebox.session import ship_package

MIN_DOCS = 10
TOP_TERMS = 10
#: Distinct terms that a task counts before it passes them on.
HELD_TERMS = 300_000
#: Cells of the count matrix that are compared at a time.
CELLS = 2_000_000
#: Patterns that one task compares, about.
BLOCK_PATTERNS = 20_000
#: Lower-cases A-Z; all other ASCII but letters separates terms.
LETTERS = bytes(c if c > 127 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))

COUNTS = "lang string, source string, term binary, count long, docs long"
CANDIDATE = "lang string, source string, item string, count long, total long"


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences and documents per lang, source and term, in parts that the caller adds up.

    Every lang and source also has an empty term that never occurs.
    """
    def rows(counts: dict, held: dict) -> pd.DataFrame:
        return pd.DataFrame([(*group, term, n, held[group][term]) for group, found in counts.items()
                             for term, n in found.items()], columns=["lang", "source", "term", "count", "docs"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, held = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                terms = text.translate(LETTERS).split()
                counts[lang, source].update(terms)
                held[lang, source].update(set(terms))
            for found in counts.values():
                found.setdefault(b"", 0)
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield rows(counts, held)
                counts, held = defaultdict(Counter), defaultdict(Counter)
        yield rows(counts, held)

    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return texts.withColumn("text", F.col("text").cast("binary")).mapInPandas(count, COUNTS)


def kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """One row per lang and term: total, and the count in each source that holds it.

    The empty term lists all sources of its lang.
    """
    parts = count_terms(docs).withColumn("term", F.col("term").cast("string")).repartition("lang", "term")
    return (parts.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
            .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("total"),
                                         F.sort_array(F.collect_list(F.struct("source", "count"))).alias("held"))
            .filter((F.col("term") == "") | (F.col("docs") >= min_docs)).drop("docs"))


def group_totals(terms: DataFrame) -> DataFrame:
    """lang, source, n (the source's term occurrences), lang_n (the language's), size (its terms)."""
    groups = (terms.select("lang", F.explode("held").alias("h")).groupBy("lang", F.col("h.source").alias("source"))
              .agg(F.sum("h.count").alias("n")))
    langs = terms.groupBy("lang").agg(F.sum("total").alias("lang_n"), F.count_if(F.col("term") != "").alias("size"))
    return groups.join(langs, "lang")


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * (count + 2) / total) by long division, so that no product overflows."""
    share, rest = np.zeros_like(counts), counts + 2
    for _ in range(3):
        share, rest = share * 1000 + rest * 1000 // totals, rest * 1000 % totals
    return share + 1


def pair_values(terms: DataFrame, totals: DataFrame) -> DataFrame:
    """lang, source, item (another source) and their difference over all terms."""
    patterns = terms.filter("term <> ''").groupBy("lang", "held").agg(F.count(F.lit(1)).alias("weight"))
    patterns = stored(patterns.select("lang", F.xxhash64("held").alias("block"), "weight", F.col("held.source").alias(
        "sources"), F.col("held.count").alias("counts")), "term-patterns")
    # Every block adds a value for each pair, so blocks are as many as the patterns need.
    patterns = patterns.withColumn("block", F.pmod("block", F.lit(patterns.count() // BLOCK_PATTERNS + 1)))
    # Block 0 is there for every language, so that one without terms has its pairs too.
    used = patterns.select("lang", "block").union(totals.select("lang", F.lit(0).cast("long"))).distinct()
    grouped = totals.join(used, "lang").select("lang", F.col("block").alias("_block"), "source", "n", "size")
    schema = "lang string, source string, item string, value long"

    def compare(patterns: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        sources = totals["source"].to_numpy()
        place = {source: i for i, source in enumerate(sources)}
        whole = (totals["n"] + 2 * totals["size"]).to_numpy()
        values = np.zeros((len(sources), len(sources)), np.int64)
        step = max(CELLS // len(sources), 1)
        for at in range(0, len(patterns), step):
            part = patterns.iloc[at:at + step]
            counts = np.zeros((len(part), len(sources)), np.int64)
            for row, (names, found) in enumerate(zip(part["sources"], part["counts"])):
                counts[row, [place[name] for name in names]] = found
            p, weight = shares(counts, whole), part["weight"].to_numpy()
            for i in range(len(sources)):
                q = p[:, i:i + 1]
                values[i] += weight @ ((p - q) ** 2 // (p + q))
        source, item = np.nonzero(~np.eye(len(sources), dtype=bool))
        return pd.DataFrame({"lang": totals["lang"].iloc[0], "source": sources[source], "item": sources[item],
                             "value": values[source, item]}) if len(source) else pd.DataFrame(
                                 columns=["lang", "source", "item", "value"])

    return (patterns.groupBy("lang", "block").cogroup(grouped.groupBy("lang", "_block"))
            .applyInPandas(compare, schema)
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def skyband(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Rows that fewer than k others beat in higher count, lower total and earlier item."""
    if len(rows) <= k:
        return rows
    item = np.unique(rows["item"].to_numpy(), return_inverse=True)[1]
    count, total = rows["count"].to_numpy(), rows["total"].to_numpy()
    order = np.lexsort((item, total, -count))  # whatever beats a row comes before it
    kept = np.empty(len(rows), np.int64)
    totals, items, n = np.empty_like(kept), np.empty_like(kept), 0
    for i in order:
        if np.count_nonzero((totals[:n] <= total[i]) & (items[:n] < item[i])) < k:
            kept[n], totals[n], items[n] = i, total[i], item[i]
            n += 1
    return rows.iloc[kept[:n]]


def skybands(rows: DataFrame, k: int) -> DataFrame:
    """The skyband of each lang and source within each partition of ``rows``."""
    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bands: dict[tuple, pd.DataFrame] = {}
        waiting = defaultdict(list)
        for batch in batches:
            for group, found in batch.groupby(["lang", "source"], sort=False):
                waiting[group].append(found)
                if sum(map(len, waiting[group])) > 1000 + len(bands.get(group, ())):
                    bands[group] = skyband(pd.concat([*waiting.pop(group), bands.get(group)]), k)
        for group in {*bands, *waiting}:
            yield skyband(pd.concat([*waiting[group], bands.get(group)]), k)

    return rows.mapInPandas(reduce, CANDIDATE)


def share(count: str, total: str) -> Column:
    """``shares`` as an expression."""
    return F.expr(f"1 + (1000000000 * CAST({count} + 2 AS DECIMAL(20, 0))) div ({total} + 2 * size)")


def overused_terms(terms: DataFrame, totals: DataFrame, k: int) -> DataFrame:
    """lang, source, item (a term) and value of terms that can be among each source's first k."""
    held = terms.filter("term <> ''").select("lang", F.explode("held").alias("h"), "term", "total").select(
        "lang", "h.source", F.col("term").alias("item"), "h.count", "total")
    merged = skybands(skybands(held, k).repartition("lang", "source"), k)
    compared = merged.join(totals, ["lang", "source"]).withColumn("p", share("count", "n")).withColumn(
        "q", share("total", "lang_n"))
    return compared.filter("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Ranked differences of each lang and source of ``docs`` (text, lang, source).

    part is ``pair`` (item is another source of the lang, all ranks) or ``term``
    (item is an overused term, ranks up to ``top_terms``).

    A null text, lang or source counts as empty. Texts count whole, repeated
    rows as often as they occur, equal values rank by item. A lang without terms has
    pairs of value 0, one with a single source has none. An empty table gives no
    rows; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    terms = stored(kept_terms(docs, min_docs), "source-terms")
    totals = stored(group_totals(terms), "source-totals")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.withColumn("rank", rank).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")

    return ranked(pair_values(terms, totals), "pair").union(
        ranked(overused_terms(terms, totals, top_terms), "term").filter(F.col("rank") <= top_terms))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of all sources of the documents in ``folder``."""
    return source_divergence(read_table(spark, folder, "documents"))
