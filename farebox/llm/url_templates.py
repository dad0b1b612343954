"""URL filters from host and path rules, generalised by a tree of path templates.

Rules decide the urls they fit. These decided urls are the labelled examples
of a template tree: per host, path segments that vary (ids, numbers, or many
rare names) become wildcards, branches whose share of blocked examples does
not differ from their parent's are merged with it, and a template is rejected
if its smoothed share of blocked examples is high. The tree judges all other
urls.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import read_table, small_side, stored

#: host/path prefix, verdict. A rule covers subdomains; the longest that fits wins.
RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
         ("com/fr/", "allow"), ("com/de/", "block")]
#: A node's segments vary if it has this many, with fewer urls for each than RARE.
MANY, RARE = 20, 3
#: Weight of the parent's share in a node's, the z value of a real difference, and the share to reject.
SMOOTHING, DIFFERENT, REJECT = 5.0, 1.96, 0.9

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    return F.translate(rest, UPPER, LOWER), path


def rule_for(host: Column, path: Column, rules=None) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null."""
    found = []
    for rule, verdict in sorted(RULES if rules is None else rules, key=lambda r: -len(r[0])):
        site, _, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{start}")
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found)


def template(path: Column) -> Column:
    """The segments of a path, with those that hold a digit or are long as wildcards."""
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(parts, lambda s: F.when(s.rlike("[0-9]") | (F.length(s) > 40), "*").otherwise(s))


def judge_templates(urls: DataFrame) -> DataFrame:
    """host, template and whether to reject it, for urls with host, template and blocked (null: unlabelled).

    The tree grows a level a pass, and only below nodes with both blocked and
    allowed examples, as no other branch can tell them apart any further.
    """
    leaves = stored(urls.groupBy("host", "template").agg(
        F.count(F.lit(1)).alias("n"), F.count("blocked").alias("labelled"),
        F.coalesce(F.sum(F.col("blocked").cast("long")), F.lit(0)).alias("bad")), "url-leaves")
    total = leaves.agg(F.sum("bad").alias("bad"), F.sum("labelled").alias("labelled"))
    tree = leaves.select("host", "template", "n", "labelled", "bad", F.array("host").alias("node")).crossJoin(
        F.broadcast(total.select(((F.col("bad") + 1) / (F.col("labelled") + 2)).alias("share"))))  # one row
    depth, settled = 0, []
    while True:
        if depth:
            segment = F.get("template", F.lit(depth - 1))
            children = tree.groupBy("node", segment.alias("segment")).agg(F.sum("n").alias("n"))
            varied = children.groupBy(F.col("node").alias("_node")).agg(
                ((F.count("segment") >= MANY) & (F.sum("n") < RARE * F.count("segment"))).alias("varied"))
            child = F.when(segment.isNull(), "").when(F.col("varied"), "*").otherwise(segment)
            tree = (tree.join(varied, F.col("node") == F.col("_node"))
                    .withColumn("node", F.concat("node", F.array(child))).drop("_node", "varied"))
        here = tree.groupBy(F.col("node").alias("_node")).agg(F.sum("bad").alias("_bad"), F.sum("labelled").alias("_n"))
        gap = F.abs(F.col("_bad") - F.col("_n") * F.col("share"))
        spread = F.sqrt(F.col("_n") * F.col("share") * (1 - F.col("share")))
        own = (F.col("_bad") + SMOOTHING * F.col("share")) / (F.col("_n") + SMOOTHING)
        # Stored, as every level reads the one before it several times.
        judged = stored(tree.join(here, F.col("node") == F.col("_node"))
                        .withColumn("share", F.when(gap > DIFFERENT * spread, own).otherwise(F.col("share")))
                        .withColumn("mixed", (F.col("_bad") > 0) & (F.col("_bad") < F.col("_n")) & (F.size("template") >= depth))
                        .drop("_node", "_bad", "_n"), "url-tree")
        settled.append(judged.where("NOT mixed").select("host", "template", "share"))
        tree = judged.where("mixed").drop("mixed")
        if tree.isEmpty():
            return reduce(DataFrame.unionAll, settled).withColumn("rejected", F.col("share") >= REJECT)
        depth += 1


def filter_urls(pages: DataFrame, rules=None) -> DataFrame:
    """``pages`` with host, path, rule, verdict and blocked_share (null where a rule decides).

    A null url has an empty host and path, fits no rule and is judged like any
    unlabelled template. Columns of ``pages`` with those names are replaced.
    """
    host, path = split_url(F.col("url"))
    split = (pages.withColumns({"host": host, "path": path})
             .withColumn("_fit", rule_for(F.col("host"), F.col("path"), rules))
             .withColumn("_template", template(F.col("path"))))
    judged = judge_templates(split.select("host", F.col("_template").alias("template"),
                                          (F.col("_fit.verdict") == "block").alias("blocked")))
    judged = small_side(stored(judged, "url-templates").select(
        F.col("host").alias("_h"), F.col("template").alias("_t"), F.col("rejected").alias("_rejected"),
        F.col("share").alias("_share")))
    return (split.join(judged, (F.col("host") == F.col("_h")) & (F.col("_template") == F.col("_t")), "left")
            .withColumn("rule", F.col("_fit.rule"))
            .withColumn("verdict", F.coalesce("_fit.verdict", F.when(F.col("_rejected"), "block").otherwise("allow")))
            .withColumn("blocked_share", F.when(F.col("_fit").isNull(), F.col("_share")))
            .drop("_h", "_t", "_fit", "_template", "_share", "_rejected"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the url of every page."""
    return filter_urls(read_table(spark, folder, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "blocked_share")
