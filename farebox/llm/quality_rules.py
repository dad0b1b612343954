"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a column expression over the whole text, so a corpus is
judged in one narrow pass without user functions or a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import let, read_table

SPACE = " \t\n\u000b\f\r"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the a of and to in is that it for was on are as with be this he at by not or from they "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als "
    "le la les de et un une des du en que est pour dans qui au pas sur plus il "
    "el los las y un una del que en es por con para se su no al lo"
).split()

#: measure, lowest and highest accepted value (None: open). A text is kept if all hold.
RULES: list[tuple[str, float | None, float | None]] = [
    ("mean_word_length", 2.0, 20.0),
    ("symbols_per_word", None, 0.3),
    ("exclamations_per_word", None, 0.3),
    ("stop_word_share", 0.02, None),
    ("duplicate_line_share", None, 0.5),
]


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), "")


def count_chars(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are in ``chars``."""
    return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("long")


def repeated_window_words(words: Column, width: int = WINDOW) -> Column:
    """Words that lie in a window of ``width`` words found at least twice in the array.

    Windows are compared by a 64-bit hash. Only texts with an equal pair of
    windows are sorted; the sort puts equal windows side by side, so the cost
    stays n log n for any text.
    """
    def covered(keys: Column) -> Column:
        placed = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))

        def repeated(pairs: Column) -> Column:
            twice = F.filter(pairs, lambda p, j: (
                F.coalesce(F.get(pairs, j + 1)["k"] == p["k"], F.lit(False))
                | F.coalesce(F.get(pairs, j - 1)["k"] == p["k"], F.lit(False))))
            starts = F.sort_array(F.transform(twice, lambda p: p["i"]))
            return F.aggregate(
                starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
                lambda a, s: F.struct((a["n"] + s + width - F.greatest(a["end"], s)).alias("n"),
                                      (s + width).alias("end")),
                lambda a: a["n"])

        return F.when(F.size(F.array_distinct(keys)) < F.size(keys), let(placed, repeated)).otherwise(0)

    keys = F.transform(F.sequence(F.lit(1), F.size(words) - (width - 1)),
                       lambda i: F.xxhash64(F.slice(words, i, width)))
    return F.when(F.size(words) > width, let(keys, covered)).otherwise(0).cast("long")


def measures(text: Column) -> Column:
    """A struct of counts over the whole text."""
    def counted(body: Column, words: Column) -> Column:
        lines = F.filter(F.split(body, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            (F.length(body) - count_chars(body, SPACE)).cast("long").alias("word_chars"),
            count_chars(body, "#*$%&|<>").alias("n_symbols"),
            count_chars(body, "!").alias("n_exclamations"),
            let(lines, lambda x: F.struct(
                F.size(x).cast("long").alias("n_lines"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("lines"),
            repeated_window_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"))

    return let(F.coalesce(text, F.lit("")), lambda body: let(words_of(body), lambda words: counted(body, words)))


def verdict(m: Column, rules=None) -> Column:
    """True where every rule of the threshold table holds for the measures ``m``."""
    per_word = F.greatest(m["n_words"], F.lit(1))
    ratios = {
        "mean_word_length": m["word_chars"] / per_word,
        "symbols_per_word": m["n_symbols"] / per_word,
        "exclamations_per_word": m["n_exclamations"] / per_word,
        "stop_word_share": m["n_stop_words"] / per_word,
        "duplicate_line_share": m["lines"]["n_dup_lines"] / F.greatest(m["lines"]["n_lines"], F.lit(1)),
    }
    kept = F.lit(True)
    for name, low, high in RULES if rules is None else rules:
        if low is not None:
            kept = kept & (ratios[name] >= low)
        if high is not None:
            kept = kept & (ratios[name] <= high)
    return kept


def base_failure(m: Column) -> Column:
    """Too few words, or too many words inside repeated windows."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def judgement(text: Column, rules=None) -> Column:
    """The measures of a text with ``base_failed`` and ``kept``, as one struct.

    A null or empty text has no words and fails. Being one expression with
    every part bound once, it costs the same in a filter as in a projection.
    """
    def judged(m: Column) -> Column:
        failed = base_failure(m)
        return F.struct(m.alias("measures"), failed.alias("base_failed"), (~failed & verdict(m, rules)).alias("kept"))

    return let(measures(text), judged)


def judge(docs: DataFrame, text: str = "text", rules=None) -> DataFrame:
    """``docs`` with ``measures``, ``base_failed`` and ``kept``.

    Repeated rows are judged alike, an empty table stays empty, and columns of
    ``docs`` named like an added one are replaced.
    """
    added = ("measures", "base_failed", "kept")
    judged = docs.withColumn("_judged", judgement(F.col(text), rules))
    return judged.select(*[F.col(f"`{c}`") for c in docs.columns if c not in added], "_judged.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    m = F.col("measures")
    return judge(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"),
        m["n_symbols"].alias("n_symbols"), m["lines"]["n_dup_lines"].alias("n_dup_lines"),
        m["n_repeat_words"].alias("n_repeat_words"), "base_failed", "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns as they were."""
    return docs.filter(judgement(F.col("text"))["kept"])
