"""Quality rules for documents, compiled from a table of thresholds into columns.

Every measure is a built-in column expression over the whole text, so the rules run
inside the scan's own stage without user functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.session import read_table

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
# Frequent short words of English, German, French and Spanish.
STOP_WORDS = """the of and to a in is it that for on with as was by an be this are from
der die das und ist nicht ein eine von zu mit sich auf für im dem den des
le la les et en un une du de que est dans qui par pour au sur pas
el los se las con para su al lo como una por""".split()

Thresholds = dict[str, tuple[float | None, float | None]]
# A document is rejected if a measure lies below its first or above its second bound.
THRESHOLDS: Thresholds = {
    "mean_word_length": (2.5, 12.0),
    "symbols_per_word": (None, 0.1),
    "stop_word_share": (0.05, None),
    "capital_share": (None, 0.3),
    "letter_share": (0.6, None),
    "duplicate_line_share": (None, 0.7),
}
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), lambda x: use(x))[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that the text has twice or more."""
    starts = F.when(F.size(words) > 2, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def beside_equal(ordered: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(ordered, k)["h"] == x["h"], F.lit(False))
        return F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1))

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = F.array_sort(F.transform(bound(ordered, beside_equal), lambda x: x["i"]))
        # A window adds three words, or fewer where it overlaps the one before.
        return F.aggregate(
            places, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
            lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")),
            lambda a: a["n"],
        )

    return bound(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))


def counts(text: Column) -> Column:
    """A struct of the counts that the rules need."""
    bare = lambda w: F.lower(F.rtrim(w, F.lit(",.;:!?")))
    only = lambda chars: F.length(F.regexp_replace(text, f"[^{chars}]+", ""))
    of_words = lambda words: F.struct(
        F.size(words).alias("n_words"),
        F.length(F.array_join(words, "")).alias("word_chars"),
        repeated_words(words).alias("n_repeat_words"),
        F.size(F.filter(words, lambda w: bare(w).isin(STOP_WORDS))).alias("n_stop"),
    )
    of_lines = lambda lines: F.struct(
        F.size(lines).alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines")
    )
    return F.struct(
        bound(F.regexp_extract_all(text, F.lit(f"[^{SPACE}]+"), F.lit(0)), of_words).alias("words"),
        bound(F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]")), of_lines).alias("lines"),
        only(SYMBOLS).alias("n_symbols"), only(r"\p{L}").alias("n_letters"), only(r"\p{Lu}").alias("n_capitals"),
    )


def broken_rules(c: Column, thresholds: Thresholds) -> Column:
    """Names of the rules that a text with these counts breaks."""
    words, lines = c["words"], c["lines"]
    share = lambda part, whole: part / F.greatest(whole, F.lit(1))
    measures = {
        "mean_word_length": share(words["word_chars"], words["n_words"]),
        "symbols_per_word": share(c["n_symbols"], words["n_words"]),
        "stop_word_share": share(words["n_stop"], words["n_words"]),
        "capital_share": share(c["n_capitals"], c["n_letters"]),
        "letter_share": share(c["n_letters"], words["word_chars"]),
        "duplicate_line_share": share(lines["n_dup_lines"], lines["n_lines"]),
    }
    broken = []
    for name, (low, high) in thresholds.items():
        under = measures[name] < low if low is not None else F.lit(False)
        over = measures[name] > high if high is not None else F.lit(False)
        broken.append(F.when(under | over, F.lit(name)))
    return F.array_compact(F.array(*broken))


def judged(text: Column, thresholds: Thresholds) -> Column:
    """Counts and verdict of a text as one struct, from one projection."""

    def verdict(c: Column) -> Column:
        words, repeated = c["words"]["n_words"], c["words"]["n_repeat_words"]
        failed = (words < MIN_WORDS) | (100 * repeated.cast("long") > MAX_REPEAT_PERCENT * words)
        return bound(broken_rules(c, thresholds), lambda broken: F.struct(
            words.cast("long").alias("n_words"), c["words"]["word_chars"].cast("long").alias("word_chars"),
            c["n_symbols"].cast("long").alias("n_symbols"), c["lines"]["n_dup_lines"].cast("long").alias("n_dup_lines"),
            repeated.cast("long").alias("n_repeat_words"), failed.alias("base_failed"),
            (~failed & (F.size(broken) == 0)).alias("kept"), broken.alias("broken_rules"),
        ))

    return bound(F.coalesce(text, F.lit("")), lambda t: bound(counts(t), verdict))


def judge(docs: DataFrame, thresholds: Thresholds = THRESHOLDS) -> DataFrame:
    """Measure ``docs`` (doc_id, text) and decide which rows stay.

    A null text has no words and fails the base rules, as every text under 50 words
    does.  Every row gets one row, repeated ones too; an empty table gives none.
    """
    return docs.select("doc_id", judged(F.col("text"), thresholds).alias("judged")).select("doc_id", "judged.*")


def passing(docs: DataFrame, thresholds: Thresholds = THRESHOLDS) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with their own columns only."""
    return docs.where(judged(F.col("text"), thresholds)["kept"])


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(read_table(spark, root, "documents"))
