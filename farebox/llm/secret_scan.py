"""Secret scans that weigh each credential by who holds it.

Patterns find credential-like spans in every whole text. How many distinct
owners and repositories hold the same value then tells widely copied examples
from live-looking secrets of one owner. Only column expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import let, read_table, small_side, stored

#: kind, pattern. Order decides between spans that start at the same character.
ASSIGN = ("(?i:(password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?"
          "([A-Za-z0-9+/_.=-]+)")
PATTERNS = [("assign", ASSIGN), ("access", "AKIA[A-Z0-9]+"), ("hex", "[0-9a-f]{16,}")]
#: Least length of an assigned value and of an access key. Hex runs have theirs in the pattern.
MIN_VALUE, MIN_ACCESS = 12, 18
#: Shorter assigned values count as secrets only if few owners hold them.
MIN_OWNED_VALUE, MAX_OWNERS = 8, 1
PLACEHOLDER = "[secret]"

SPAN = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"


def matches(text: Column, pattern: str, rank: int, kind: str) -> Column:
    """All leftmost non-overlapping matches with their code-point positions.

    The texts between matches come from splitting by the same pattern, so
    running lengths give the positions.
    """
    def placed(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        steps = F.zip_with(gaps, found, lambda g, m: F.struct(F.length(g).alias("gap"), m.alias("m")))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("out"))

        def step(a: Column, s: Column) -> Column:
            begin = a["at"] + s["gap"]
            end = begin + F.length(s["m"])
            span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                            end.alias("end"), s["m"].alias("value"))
            return F.struct(end.alias("at"), F.concat(a["out"], F.array(span)).alias("out"))

        return F.aggregate(steps, start, step, lambda a: a["out"])

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(found, lambda x: F.when(F.size(x) > 0, placed(x)).otherwise(F.array().cast(SPAN)))


def assigned_value(span: Column) -> Column:
    return F.regexp_extract(span["value"], ASSIGN, 2)


def find_spans(text: Column) -> Column:
    """All pattern matches of a text by start and kind, each with ``certain``.

    Certain spans are long enough to count on their own; the others are
    candidates that the ownership counts decide.
    """
    text = F.coalesce(text, F.lit(""))
    kinds = [matches(text, pattern, rank, kind) for rank, (kind, pattern) in enumerate(PATTERNS)]

    def judged(s: Column) -> Column:
        assigned = s["kind"] == "assign"
        value = F.when(assigned, assigned_value(s)).otherwise(s["value"])
        least = F.when(assigned, MIN_VALUE).when(s["kind"] == "access", MIN_ACCESS).otherwise(0)
        return F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["kind"].alias("kind"),
                        s["end"].alias("end"), F.xxhash64(value).alias("key"),
                        (F.length(value) >= least).alias("certain"),
                        F.length(value).alias("size"))

    spans = F.transform(F.concat(*kinds), judged)
    return F.sort_array(F.filter(spans, lambda s: s["certain"] | (
        (s["kind"] == "assign") & (s["size"] >= MIN_OWNED_VALUE))))


def value_owners(spans: DataFrame) -> DataFrame:
    """Per value: how many owners and repositories hold it.

    ``spans`` has key, owner and repository; a null owner counts as one owner.
    Each step first combines within its task, so a value copied into a third
    of all repositories is no hot group.
    """
    held = spans.groupBy("key", "owner", "repository").agg(F.count(F.lit(1)).alias("n"))
    by_owner = held.groupBy("key", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    return by_owner.groupBy("key").agg(F.count(F.lit(1)).alias("owners"),
                                       F.sum("repositories").alias("repositories"))


def scan(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """One row per row of ``docs``: repository, text_key, and ``spans`` with their ownership.

    A span carries ``certain``, ``owners`` and ``repositories``. Uncertain
    candidates stay only if at most ``MAX_OWNERS`` owners hold their value. A
    null or empty text has no spans; repeated rows get the same spans; other
    columns of ``docs`` are ignored.
    """
    found = stored(docs.select(F.col(repository).alias("repository"), F.col(owner).alias("owner"),
                               F.xxhash64("text").alias("text_key"), find_spans(F.col("text")).alias("spans")),
                   "secret-spans")
    each = found.select("repository", "text_key", "owner", F.explode("spans").alias("span")).select(
        "repository", "text_key", "owner", "span", F.col("span.key").alias("key"))
    weighed = (each.join(value_owners(each), "key")
               .filter(F.col("span.certain") | (F.col("owners") <= MAX_OWNERS))
               .groupBy("repository", "text_key")
               .agg(F.sort_array(F.collect_set(F.struct(
                   "span.start", "span.rank", "span.kind", "span.end", "span.certain", "owners",
                   "repositories"))).alias("weighed")))
    right = weighed.select(F.col("repository").alias("_r"), F.col("text_key").alias("_t"), "weighed")
    joined = found.join(right, F.col("repository").eqNullSafe(F.col("_r")) & (F.col("text_key") == F.col("_t")),
                        "left")
    empty = F.array().cast(right.schema["weighed"].dataType)
    return joined.select("repository", "text_key", F.coalesce("weighed", empty).alias("spans"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, with those that only one source holds."""
    found = scan(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["certain"])

    def count(spans: Column, kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        F.col("repository").alias("doc_id"), count(base, "assign").alias("n_assign"),
        count(base, "access").alias("n_access"), count(base, "hex").alias("n_hex"),
        F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["owners"] <= MAX_OWNERS)).cast("long").alias("n_one_owner"),
        F.size(F.filter("spans", lambda s: s["owners"] > MAX_OWNERS)).cast("long").alias("n_widely_copied"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret span replaced by a placeholder.

    Only texts with spans are rewritten. The span table joins by broadcast
    while it is small, else by shuffle.
    """
    spans = stored(scan(docs).filter(F.size("spans") > 0).distinct().select(
        F.col("repository").alias("_r"), F.col("text_key").alias("_t"), F.col("spans").alias("_spans")),
        "secret-redactions")

    def rewritten(text: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

        def step(a: Column, s: Column) -> Column:
            fresh = F.when(s["start"] >= a["at"], F.array(
                F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit(PLACEHOLDER)))
            return F.struct(F.greatest(a["at"], s["end"]).alias("at"),
                            F.concat(a["out"], F.coalesce(fresh, F.array().cast("array<string>"))).alias("out"))

        return F.aggregate("_spans", start, step, lambda a: F.concat(
            F.array_join(a["out"], ""), F.substring(text, a["at"] + 1, F.length(text))))

    joined = docs.join(small_side(spans), F.col("doc_id").eqNullSafe(F.col("_r"))
                       & (F.xxhash64("text") == F.col("_t")), "left")
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(rewritten(F.col("text")))
    return joined.select(*[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns])
