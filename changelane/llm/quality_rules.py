"""Document quality rules: a threshold table compiled into one Spark projection.

``MEASURES`` names per-document figures built from Spark's own array and string functions, and a
rule bounds one figure from below, from above or both. ``apply_rules`` evaluates every figure and
every rule in plain projections over the scan: no user function, no shuffle, whole texts.

Defined results for odd input: a null or empty text has no words, all counts 0 and fails the
length rule; ratios over nothing are 0; repeated rows are judged one by one alike; an empty table
gives an empty result; further columns of the input pass through, one that has the name of an output
column is replaced by it, and one that has the name of a working column (``WORKING``) is left out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it was on are as with be at this from by "
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch "
    "de la le et les des en un du une que est pour qui dans par sur au avec pas "
    "que el los del se las por con no para su al lo como más o y una es").split()


@dataclass(frozen=True)
class Rule:
    """``measure`` must lie in [low, high]; an absent bound does not bind."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None

    def holds(self) -> Column:
        value, ok = F.col(self.measure), F.lit(True)
        if self.low is not None:
            ok = ok & (value >= self.low)
        if self.high is not None:
            ok = ok & (value <= self.high)
        return ok


DEFAULT_RULES = (
    Rule("mean word length", "mean_word_chars", 2.0, 12.0),
    Rule("few symbols", "symbol_ratio", None, 0.1),
    Rule("some stop words", "stop_word_ratio", 0.03, None),
    Rule("few repeated lines", "dup_line_ratio", None, 0.5),
    Rule("few capital letters", "upper_ratio", None, 0.5),
)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORKING = ("_body", "_words", "_lines", "_windows")
RATIOS = {
    "mean_word_chars": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "upper_ratio": ("n_upper", "word_chars"),
}


def _windows(n: Column) -> Column:
    """Hashes of all 3-word windows beside their positions, sorted by hash."""
    return F.when(n >= 3, F.expr("""
        sort_array(transform(sequence(0, size(_words) - 3), i -> struct(
          xxhash64(get(_words, i), get(_words, i + 1), get(_words, i + 2)) as h, i as i)))"""))


# Windows equal to a neighbour in hash order occur twice or more; each marks its three words.
_COVERED = """
coalesce(size(array_distinct(flatten(transform(
  filter(_windows, (x, j) -> x.h <=> get(_windows, j - 1).h or x.h <=> get(_windows, j + 1).h),
  x -> array(x.i, x.i + 1, x.i + 2))))), 0)"""


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one column for each count and ratio."""
    body = F.coalesce(F.col(text), F.lit(""))
    made = [*COUNTS, *RATIOS, "n_stop_words", "n_lines", "n_upper"]
    out = docs.drop(*made, *WORKING).select(
        "*", body.alias("_body"),
        F.filter(F.split(body, SPACE), lambda w: w != "").alias("_words"),
        F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))
    out = out.withColumn("_windows", _windows(F.size("_words")))
    def long(c: Column) -> Column:
        return c.cast("long")

    out = out.withColumns({
        "n_words": long(F.size("_words")),
        "word_chars": long(F.length(F.array_join("_words", ""))),
        "n_symbols": long(F.length(F.regexp_replace("_body", r"[^#*$%&|<>]+", ""))),
        "n_upper": long(F.length(F.regexp_replace("_body", r"\P{Lu}+", ""))),
        "n_lines": long(F.size("_lines")),
        "n_dup_lines": long(F.size("_lines") - F.size(F.array_distinct("_lines"))),
        "n_repeat_words": long(F.when(F.col("_windows").isNull(), 0).otherwise(F.expr(_COVERED))),
        "n_stop_words": long(F.size(F.filter(
            "_words", lambda w: F.lower(w).isin(*sorted(set(STOP_WORDS)))))),
    }).drop(*WORKING)
    return out.withColumns({name: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
                            for name, (a, b) in RATIOS.items()})


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES, text: str = "text",
                min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Measures of every document, ``base_failed`` (too short, or too many words in repeated
    windows), ``failed_rules`` (names, in table order) and ``kept``."""
    out = measure(docs, text)
    base = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    failed = F.array_compact(F.array(*[F.when(~r.holds(), F.lit(r.name)) for r in rules],
                                     F.lit(None).cast("string")))
    return out.withColumns({"base_failed": base, "failed_rules": failed}).withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
