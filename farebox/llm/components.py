"""Distributed connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.tables import small_side, stored

#: Rounds that go by the nodes themselves, which settle stars and cliques at once.
PLAIN_ROUNDS = 2


def connected_components(links: DataFrame) -> DataFrame:
    """node and root, the smallest node reachable, for every node in ``links`` (a, b).

    Each round hooks every node to its lowest neighbour and redraws the links
    between what is left. After the first rounds, a hash that is new in each round
    says what is lowest, so that about half of a long chain goes at a time and
    the rounds grow with the logarithm of its length. Only joins and
    minima are used, so a node with very many links is split like any skewed
    key. Every round's links are stored, so a lost executor repeats little.
    """
    links = stored(links.filter("a != b").distinct(), "links")
    nodes = stored(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn(
        "root", F.col("node")), "roots")
    number = 0
    while not links.isEmpty():
        def rank(node: str, number: int = number) -> Column:
            place = F.lit(0) if number < PLAIN_ROUNDS else F.xxhash64(node, F.lit(number))
            return F.struct(place.alias("place"), F.col(node).alias("node"))

        both = links.union(links.select("b", "a"))
        hooks = both.groupBy(F.col("a").alias("_from")).agg(F.min(rank("b")).alias("_low")).filter(
            F.col("_low") < rank("_from")).select("_from", F.col("_low.node").alias("_to"))
        hooks = small_side(stored(hooks, "hooks"))

        def follow(df: DataFrame, column: str, hooks: DataFrame = hooks) -> DataFrame:
            moved = df.join(hooks, F.col(column) == F.col("_from"), "left")
            return moved.withColumn(column, F.coalesce("_to", column)).drop("_from", "_to")

        links = stored(follow(follow(links, "a"), "b").filter("a != b").distinct(), "links")
        nodes = stored(follow(nodes, "root"), "roots")
        number += 1
    if number <= PLAIN_ROUNDS:
        return nodes
    smallest = nodes.groupBy("root").agg(F.min("node").alias("_smallest"))
    return stored(nodes.join(smallest, "root").select("node", F.col("_smallest").alias("root")), "roots")
