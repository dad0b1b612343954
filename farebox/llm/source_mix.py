"""Mixing sources to target weights.

Targets are water-filled: each source gets its weight's share, at most
``MAX_REPEATS`` times its own size. A source is a fixed pseudo-random
permutation of its documents, cut into blocks. Whole passes and a leading part
of the permutation give the words to take; where the next document is too long,
shorter ones from further on fill the gap. The blocks to draw are dealt to
output shards by a splitting tree: every node halves its block draws at
random without replacement, so each half's counts by source follow a
multivariate hypergeometric law and quotas are met exactly. Rows are shuffled
inside their shard only. The number of shards grows with the words to mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.quality_rules import words_of
from farebox.llm.tables import read_table, small_side, stored

MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
#: Least levels of the splitting tree (2 ** 6 shards), and mean words of a shard above that.
LEVELS = 6
SHARD_WORDS = 20_000_000


def order_key(seed: str = "mix") -> Column:
    """Place of a document in its source's permutation; equal for equal rows."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.xxhash64("text"))


def levels_for(words: int) -> int:
    """Levels of the splitting tree for so many words."""
    return max(LEVELS, math.ceil(math.log2(max(1, words / SHARD_WORDS))))


def block_of(key: Column, levels: int) -> Column:
    """Block number of a permutation place, from its top bits; a source has two blocks for each shard."""
    return (F.shiftright(key, 63 - levels) + 2 ** levels).cast("int")


def targets(sizes: DataFrame, weights=WEIGHTS) -> DataFrame:
    """Source, its size and its target, for ``sizes`` with source and size.

    Sources take the weights in turn, in code-point order with null last.
    Those whose share exceeds their cap are filled first; the rest share what
    is left by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    cap = MAX_REPEATS * F.col("source_size").cast("double")
    by_need = Window.orderBy("need", "turn")
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("need", "turn").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (sources.select("source", "source_size", turn.alias("turn"), weight.alias("weight"), cap.alias("cap"))
            .withColumn("need", F.col("cap") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("fill", F.min(F.when(F.col("level") <= F.col("need"), F.struct("need", "turn", "level")))
                        .over(every)["level"])
            .select("source", "source_size",
                    F.least("cap", F.col("fill") * F.col("weight")).alias("target")))


def in_last_pass() -> Column:
    """Whether a document lies in the leading part of the permutation that the last pass takes."""
    return F.coalesce((F.col("block") < F.col("last_block")) | (
        (F.col("block") == F.col("last_block")) & (F.col("key") <= F.col("cut"))), F.lit(False))


def gap_fillers(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """_s and fillers: what fills the gap that each source's cut left, from the documents beyond it.

    The longest that fit go first. ``fillers`` maps a size to the last key
    taken of it, so the list is as short as a source has sizes.
    """
    ends = small_side(plan.select(F.col("source").alias("_s"), "last_block", "cut", "gap").filter("gap >= 1"))
    beyond = sizes.join(ends, F.col("source").eqNullSafe(F.col("_s"))).filter(
        ~in_last_pass() & (F.col("size") > 0) & (F.col("size") <= F.col("gap"))).select("_s", "gap", "size", "key")
    offers = stored(beyond.groupBy("_s", "gap", "size").agg(F.count(F.lit(1)).alias("n")), "mix-offers")

    def add(got: Column, one: Column) -> Column:
        number = F.least(one["n"], F.floor(got["left"] / one["size"]))
        return F.when(number > 0, F.struct(
            (got["left"] - number * one["size"]).alias("left"),
            F.concat(got["some"], F.array(F.struct(one["size"].alias("size"), one["n"].alias("n"), number.alias("wanted"))))
            .alias("some"))).otherwise(got)

    start = F.struct(F.max("gap").alias("left"), F.array().cast("array<struct<size:bigint,n:bigint,wanted:bigint>>").alias("some"))
    longest = F.sort_array(F.collect_list(F.struct("size", "n")), asc=False)
    chosen = stored(offers.groupBy("_s").agg(F.aggregate(longest, start, add)["some"].alias("some"))
                    .select("_s", F.inline("some")), "mix-chosen")
    # Few sizes are taken in part; only their documents are put in order.
    part = small_side(chosen.filter("wanted < n").select(F.col("_s").alias("_p"), F.col("size").alias("_size"), "wanted"))
    reached = F.count(F.lit(1)).over(Window.partitionBy("_s", "size").orderBy("key").rangeBetween(
        Window.unboundedPreceding, Window.currentRow))
    upto = (beyond.join(part, F.col("_s").eqNullSafe(F.col("_p")) & (F.col("size") == F.col("_size")))
            .withColumn("reached", reached).filter("reached <= wanted")
            .groupBy("_s", "size").agg(F.max("key").alias("key")))
    whole = chosen.filter("wanted = n").select("_s", "size", F.lit(2 ** 63 - 1).alias("key"))
    return whole.union(upto).groupBy("_s").agg(F.map_from_entries(F.collect_list(F.struct("size", "key"))).alias("fillers"))


def draws(sizes: DataFrame, levels: int, weights=WEIGHTS) -> DataFrame:
    """Per source: target, whole passes, the cut and fillers of the last pass, and the shard of every block drawn."""
    wanted = stored(targets(sizes, weights).withColumn(
        "passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
        .cast("int")).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")), "mix-targets")
    # The block in which the last pass ends, then the document in it.
    blocks = sizes.groupBy("source", "block").agg(F.sum("size").alias("size"))
    along = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ends = (blocks.withColumn("before", F.coalesce(F.sum("size").over(along), F.lit(0)))
            .join(small_side(wanted.select(F.col("source").alias("_s"), "rest")),
                  F.col("source").eqNullSafe(F.col("_s")))
            .filter((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("size") > F.col("rest")))
            .select("_s", F.col("block").alias("last_block"), "before", "rest"))
    ends = small_side(stored(ends, "mix-ends"))
    running = F.sum("size").over(Window.partitionBy("source", "block").orderBy("key").rangeBetween(
        Window.unboundedPreceding, Window.currentRow))
    # Half a word absorbs the rounding of targets.
    fits = F.col("reached") <= F.col("rest") + 0.5
    cut = (sizes.join(ends, F.col("source").eqNullSafe(F.col("_s")) & (F.col("block") == F.col("last_block")))
           .withColumn("reached", F.col("before") + running)
           .groupBy("_s", "last_block").agg(
               F.max(F.when(fits, F.col("key"))).alias("cut"),
               (F.first("rest") + 0.5 - F.coalesce(F.max(F.when(fits, F.col("reached"))), F.first("before"))).alias("gap")))
    plan = wanted.join(small_side(stored(cut, "mix-cuts")), F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s")
    plan = stored(plan, "mix-plan")
    fillers = stored(gap_fillers(sizes, plan), "mix-fillers")

    passes = plan.select("source", F.explode(F.sequence(F.lit(0), "passes")).alias("pass"), "passes", "last_block")
    drawn = passes.select("source", "pass", F.explode(F.when(
        (F.col("pass") < F.col("passes")) | F.col("last_block").isNotNull(),
        F.sequence(F.lit(0), F.lit(2 ** (levels + 1) - 1)))).alias("block"))
    node = drawn.withColumn("shard", F.lit(0))
    for depth in range(levels):
        here = Window.partitionBy("shard")
        place = F.row_number().over(here.orderBy(F.xxhash64(F.lit(depth), "source", "pass", "block"),
                                                 "source", "pass", "block"))
        node = node.withColumn("shard", 2 * F.col("shard") + F.when(
            2 * place > F.count(F.lit(1)).over(here), 1).otherwise(0))
    shards = node.groupBy(F.col("source").alias("_s")).agg(F.transform(
        F.array_sort(F.collect_list(F.struct("pass", "block", "shard"))), lambda d: d["shard"]).alias("shards"))
    for side in (shards, fillers):
        plan = plan.join(side, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s")
    return plan


def take(docs: DataFrame, weights=WEIGHTS) -> DataFrame:
    """``docs`` (with source, key and size) and, per row, the shards that its copies go to.

    ``draws`` decides everything, so the step is a join with one row per source.
    """
    sizes = stored(docs.select("source", "key", "size"), "mix-sizes")
    levels = levels_for(sizes.agg(F.sum("size")).first()[0] or 0)
    block = block_of(F.col("key"), levels)
    plan = small_side(stored(draws(sizes.withColumn("block", block), levels, weights),
                             "mix-draws").withColumnRenamed("source", "_s"))
    filler = F.coalesce(F.col("key") <= F.try_element_at("fillers", F.col("size")), F.lit(False))
    copies = F.col("passes") + F.when(in_last_pass() | filler, 1).otherwise(0)
    shards = F.transform(F.sequence(F.lit(0), copies - 1),
                         lambda n: F.get("shards", (n * 2 ** (levels + 1) + F.col("block")).cast("int")))
    return (docs.withColumn("block", block).join(plan, F.col("source").eqNullSafe(F.col("_s")), "left")
            .withColumn("copies", F.when(copies > 0, shards).otherwise(F.array().cast("array<int>"))))


def sized(docs: DataFrame) -> DataFrame:
    """``docs`` with the size in words and the place in the permutation."""
    return (docs.withColumn("size", F.size(words_of(F.col("text"))).cast("long"))
            .withColumn("key", order_key()))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, and the shards they go to."""
    docs = stored(sized(read_table(spark, folder, "documents")).select(
        "doc_id", "source", "size", "key"), "mix-documents")
    return take(docs).select("doc_id", "size", "source_size", "target",
                             (F.col("size") * F.size("copies")).alias("taken"), F.col("copies").alias("shards"))


def mixed(docs: DataFrame, weights=WEIGHTS) -> DataFrame:
    """The mix itself: ``docs`` rows, repeated as drawn, shuffled within their shard.

    Null texts count no words and follow their source's passes; a null source
    is a source of its own. Repeated rows share one place in the permutation
    and are taken together. Columns keep their names, whatever they are.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    body = sized(docs.select(row, "doc_id", "source", "text")).drop("doc_id", "text")
    return (take(body, weights)
            .select("_row", "key", F.posexplode("copies").alias("copy", "shard"))
            .repartition("shard").sortWithinPartitions("shard", F.xxhash64("shard", "copy", "key"))
            .select("_row.*"))
