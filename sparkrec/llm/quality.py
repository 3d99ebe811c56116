"""Rule-based document quality: one table of thresholds, compiled into Spark expressions.

Every measure is a built-in Spark function over the whole text, so scoring a corpus is a
single scan without shuffles or user functions.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm.text import WORD, read_table

SYMBOLS = r"[#*$%&|<>]"

# Frequent function words of these languages: English, French, German and Spanish.
LISTED_LANGUAGES = ("en", "fr", "de", "es")
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "as", "with", "on", "was", "be", "by", "are", "this",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "est", "que", "qui", "dans", "pour", "pas", "sur", "en",
    "der", "die", "das", "und", "ein", "eine", "ist", "nicht", "mit", "von", "den", "zu", "auf", "für",
    "el", "los", "las", "y", "una", "es", "por", "con", "no", "para", "del", "se", "al",
)


class Rule(NamedTuple):
    """A document passes if ``low <= measure <= high``; a null measure passes."""

    measure: str
    low: float
    high: float


# Counts first; the other measures are ratios.
BASE_RULES = (
    Rule("n_words", 50, float("inf")),
    Rule("repeat_ratio", 0, 0.5),
)
RULES = (
    Rule("mean_word_chars", 1.5, 25),
    Rule("symbol_ratio", 0, 0.2),
    Rule("stop_word_ratio", 0.02, 1),
    Rule("dup_line_ratio", 0, 0.5),
)


def passes(rules: tuple[Rule, ...]) -> Column:
    """The conjunction of all rules as one Boolean expression."""
    out = F.lit(True)
    for rule in rules:
        m = F.col(rule.measure)
        out = out & F.coalesce((m >= F.lit(rule.low)) & (m <= F.lit(rule.high)), F.lit(True))
    return out


def _has_list(docs: DataFrame, lang: str) -> Column:
    """Whether the document's language, whose code may name a region too, is a listed one."""
    if lang not in docs.columns:
        return F.lit(False)
    return F.coalesce(F.lower(F.regexp_extract(F.col(lang), "^[A-Za-z]+", 0)).isin(*LISTED_LANGUAGES), F.lit(False))


def _covered_words(starts: Column) -> Column:
    """How many words the 3-word windows that start at these ascending positions cover."""
    new = F.transform(starts, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - p, F.lit(3))).cast("long"))
    return F.when(F.size(starts) == 0, F.lit(0).cast("long")).otherwise(
        F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)
    )


def measure(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), lang: str = "lang") -> DataFrame:
    """The ``keep`` columns of ``docs`` and the measures that the rules name.

    A null text counts as empty: no words, all counts 0 and null ratios.
    The stop-word ratio is null too unless the column ``lang`` names a listed language.

    Only a text with some 3-word window found twice needs the windows' positions.  They
    come from sorting the windows' hashes with their positions, so equal windows become
    neighbours in O(n log n).
    """
    body = F.coalesce(F.col(text), F.lit(""))
    # What several expressions read is a column of its own, so that it is computed once.
    d = docs.select(*keep, body.alias("_text"), F.regexp_extract_all(body, F.lit(WORD), F.lit(0)).alias("_words"), _has_list(docs, lang).alias("_listed"))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(WORD))
    d = d.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.when(F.col("_listed"), F.size(F.filter("_words", lambda w: F.lower(w).isin(*STOP_WORDS)))).alias("_stop"),
        lines.alias("_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    h, later = F.col("_hashes"), lambda k: F.slice("_hashes", k + 1, F.greatest(F.size("_hashes"), F.lit(1)))
    pairs = F.zip_with(h, later(1), lambda a, b: F.xxhash64(a, b))
    d = d.select(
        *keep, "n_words", "word_chars", "n_symbols", "_stop",
        F.size("_lines").alias("_n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.slice(F.zip_with(pairs, later(2), lambda a, b: F.xxhash64(a, b)), F.lit(1), F.greatest(F.size(h) - 2, F.lit(0))).alias("_windows"),
    )
    none = F.array().cast("array<struct<hash:bigint,at:bigint>>")
    some_twice = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.transform("_windows", lambda x, i: F.struct(x.alias("hash"), i.cast("long").alias("at")))
    d = d.select("*", F.when(some_twice, F.sort_array(placed)).otherwise(none).alias("_placed"))
    p = F.col("_placed")

    def same(x: Column, y: Column) -> Column:
        return F.coalesce(x["hash"] == y["hash"], F.lit(False))

    repeats = F.filter(p, lambda x, k: same(x, F.get(p, k + 1)) | same(x, F.get(p, k - 1)))
    d = d.select("*", F.sort_array(F.transform(repeats, lambda x: x["at"])).alias("_repeats"))
    d = d.select("*", _covered_words(F.col("_repeats")).alias("n_repeat_words"))

    def ratio(a: str, b: str) -> Column:
        return F.when(F.col(b) > 0, F.col(a) / F.col(b))

    measured = d.select(
        *keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ratio("word_chars", "n_words").alias("mean_word_chars"),
        ratio("n_symbols", "word_chars").alias("symbol_ratio"),
        ratio("_stop", "n_words").alias("stop_word_ratio"),
        ratio("n_dup_lines", "_n_lines").alias("dup_line_ratio"),
        ratio("n_repeat_words", "n_words").alias("repeat_ratio"),
    )
    # The optimizer would move a filter on a measure below all of the steps above, and copy
    # each step's expressions into the next.  It moves none below an observed plan.
    return measured.observe(f"document-quality-{uuid.uuid4().hex[:12]}", F.count(F.lit(1)).alias("documents"))


def judge(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), lang: str = "lang") -> DataFrame:
    """``measure`` with two verdicts: ``base_failed`` (a base rule is broken) and ``kept``
    (no rule at all is broken)."""
    measured = measure(docs, text, keep, lang)
    base = passes(BASE_RULES)
    return measured.withColumns({"base_failed": ~base, "kept": base & passes(RULES)})


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass every rule, with their own columns only."""
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text).alias("text"), lang.alias("lang"))
    return judge(packed, "text", ("row",)).where("kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdicts of every document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    return judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "mean_word_chars", "symbol_ratio", "stop_word_ratio", "dup_line_ratio",
    )
