"""Heuristic quality rules compiled into one projection.

``RULES`` is a threshold table: each row names a measure and the range a
good document keeps it in.  ``quality_rules`` computes the measures with
built-in functions only and compiles the table into one verdict column, so
the whole operator is a map over the documents without any shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.text_columns import NOT_SPACE, bind, words_of

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SYMBOLS = r"[#*$%&|<>]+"

#: Frequent function words of the languages the rules are meant for.
STOP_WORDS = (
    "the and of to in is that it was for on with as by this "
    "der die das und ist ein eine von mit zu den nicht auf "
    "le la les des et est un une que de en dans pour "
    "el los las del y se con por para no al"
).split()


class Rule(NamedTuple):
    """A measure and the closed range it must stay in.

    The rule applies to documents of at least ``min_words`` words, because
    ratios of very short texts say little.
    """

    measure: str
    low: float
    high: float
    min_words: int = 0


RULES = (
    Rule("n_words", MIN_WORDS, float("inf")),
    Rule("mean_word_chars", 2, 12, 20),
    Rule("symbol_ratio", 0, 0.1),
    Rule("stop_word_ratio", 0.02, 1, 50),
    Rule("dup_line_ratio", 0, 0.5),
)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of five words found twice or more.

    Windows are compared by a 64-bit hash of their words' hashes.  Most texts
    repeat none, which a distinct count over the hashes settles; only the
    others sort their (hash, position) pairs, mark equal neighbours and add
    up the stretches that the marked windows cover.
    """
    def windows(hashed: Column) -> Column:
        return F.when(
            F.size(hashed) >= WINDOW,
            F.transform(F.sequence(F.lit(0), F.size(hashed) - WINDOW),
                        lambda i: F.xxhash64(*[F.get(hashed, i + k) for k in range(WINDOW)])),
        ).otherwise(F.array().cast("array<long>"))

    hashes = bind(F.transform(words, lambda w: F.xxhash64(w)), windows)

    def positions(pairs: Column) -> Column:
        def repeated(pair: Column, i: Column) -> Column:
            before, after = F.get(pairs, i - 1)["h"], F.get(pairs, i + 1)["h"]
            return F.coalesce(pair["h"] == before, F.lit(False)) | F.coalesce(
                pair["h"] == after, F.lit(False))
        return F.sort_array(F.transform(F.filter(pairs, repeated), lambda pair: pair["i"]))

    def covered(starts: Column) -> Column:
        lengths = F.transform(starts, lambda p, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(lengths, F.lit(0).cast("long"), lambda total, x: total + x)

    def count(hashed: Column) -> Column:
        pairs = F.sort_array(F.transform(
            hashed, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashed)) == F.size(hashed), F.lit(0).cast("long")
                      ).otherwise(bind(bind(pairs, positions), covered))

    return bind(hashes, count)


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    return bind(lines, lambda kept: (F.size(kept) - F.size(F.array_distinct(kept))).cast("long"))


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """One boolean over the measure columns: every applicable rule holds."""
    kept = F.lit(True)
    for rule in rules:
        inside = F.col(rule.measure) >= rule.low
        if rule.high != float("inf"):
            inside &= F.col(rule.measure) <= rule.high
        kept &= inside if not rule.min_words else (F.col("n_words") < rule.min_words) | inside
    return kept


def quality_rules(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures and verdict of every document, from its whole text.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words``, ``base_failed`` (too few words or too many
    repeated ones), ``kept`` and the ratios that the rules read.

    A NULL or empty text has no words and fails.  Repeated rows and rows
    with a NULL ``doc_id`` are each judged on their own, and other columns
    of the input are ignored.
    """
    either_case = STOP_WORDS + [w.capitalize() for w in STOP_WORDS]
    measured = (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("words", words_of(F.col("text")))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))
             ).cast("long").alias("n_symbols"),
            _repeated_lines(F.col("text")).alias("n_dup_lines"),
            _repeated_words(F.col("words")).alias("n_repeat_words"),
            (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
             ).alias("n_lines"),
            F.size(F.filter("words", lambda w: w.isin(either_case))).alias("n_stop_words"),
        )
    )
    some_words = F.greatest(F.col("n_words"), F.lit(1))
    rated = measured.select(
        "*",
        (F.col("word_chars") / some_words).alias("mean_word_chars"),
        (F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))).alias("symbol_ratio"),
        (F.col("n_stop_words") / some_words).alias("stop_word_ratio"),
        (F.col("n_dup_lines") / F.col("n_lines")).alias("dup_line_ratio"),
        ((F.col("n_words") < MIN_WORDS)
         | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
         ).alias("base_failed"),
    )
    return rated.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & verdict(rules)).alias("kept"),
        "mean_word_chars", "symbol_ratio", "stop_word_ratio", "dup_line_ratio")
