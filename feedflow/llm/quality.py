"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a built-in column expression over the whole text, so the rules run
inside the scan stage, without a shuffle and without user functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.llm.text import BLANK, bind, read_documents, whole, words_of

# Function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from in is it not of on or that the this to was with "
    "auf das dem den der des die ein eine im ist mit nicht sich und von zu "
    "au avec ce dans de du en est et il la le les pas pour que qui sur un une "
    "al como con del el es las lo los no para por se su y"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low <= measure <= high``; None leaves a side open."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("too_short", "n_words", low=10),
    Rule("repeated_words", "repeat_ratio", high=0.20),
    Rule("symbols", "symbol_ratio", high=0.10),
    Rule("repeated_lines", "dup_line_ratio", high=0.50),
    Rule("word_length", "mean_word_chars", low=2.0, high=20.0),
    Rule("capitals", "capital_ratio", high=0.40),
    Rule("no_function_words", "stop_word_ratio", low=0.02),
)


def _repeated_words(words: Column) -> Column:
    """How many words lie in a five-word window that occurs twice or more.

    Windows are compared by 64-bit hashes. A text without a repeated window, the usual
    case, is settled by one distinct count; otherwise equal windows are brought
    together by sorting, which keeps very long repetitive texts near linear.
    """

    def covered(pos: Column) -> Column:
        overlap = F.transform(pos, lambda p, k: F.greatest(F.lit(0), 5 - (p - F.get(pos, k - 1))))
        return 5 * F.size(pos) - F.aggregate(overlap, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0)))

    def positions(run: Column) -> Column:
        alike = F.filter(
            run,
            lambda x, k: F.get(run, k + 1)["h"].eqNullSafe(x["h"]) | F.get(run, k - 1)["h"].eqNullSafe(x["h"]),
        )
        return F.sort_array(F.transform(alike, lambda x: x["at"]))

    def count(hashes: Column) -> Column:
        runs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            bind(bind(runs, positions), covered)
        )

    hashes = F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, 5)]))
    return F.when(F.size(words) < 5, F.lit(0)).otherwise(
        bind(F.slice(hashes, F.lit(1), F.greatest(F.size(words) - 4, F.lit(0))), count)
    )


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "_stops", "_capitals", "_lines")


def _counted(t: Column) -> Column:
    """A struct of ``COUNTS``; the text is cut into words and lines once."""
    stops = [*STOP_WORDS, *(w.capitalize() for w in STOP_WORDS)]

    def count(pieces: Column, words: Column, lines: Column) -> Column:
        counts = (
            F.size(words),
            F.length(t) - F.size(pieces) + 1,
            F.size(F.split(t, "[#*$%&|<>]")) - 1,
            F.size(lines) - F.size(F.array_distinct(lines)),
            _repeated_words(words),
            F.size(F.filter(words, lambda w: w.isin(stops))),
            F.size(F.split(t, "[A-Z]")) - 1,
            F.size(lines),
        )
        return F.struct(*[c.cast("long").alias(name) for name, c in zip(COUNTS, counts, strict=True)])

    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return bind(F.split(t, BLANK), lambda p: bind(words_of(p), lambda w: bind(lines, lambda x: count(p, w, x))))


def _measured(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with the counts and ratios that rules refer to (same-named columns are
    replaced).

    The counts come from a generator of one row: a filter on them would otherwise be moved
    below this projection, and every count worked out again for each mention in it.
    """
    rest = [c for c in docs.columns if c not in COUNTS]
    counted = docs.select(*rest, F.inline(F.array(_counted(whole(text)))))
    n = F.greatest(F.col("n_words"), F.lit(1))
    return counted.withColumns({
        "repeat_ratio": F.col("n_repeat_words") / n,
        "symbol_ratio": F.col("n_symbols") / n,
        "dup_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("_lines"), F.lit(1)),
        "mean_word_chars": F.col("word_chars") / n,
        "capital_ratio": F.col("_capitals") / F.greatest(F.col("word_chars"), F.lit(1)),
        # one word more than found, so that a short text isn't judged by chance
        "stop_word_ratio": (F.col("_stops") + 1) / n,
    }).drop("_lines", "_stops", "_capitals")


def _broken(rule: Rule) -> Column:
    sides = []
    if rule.low is not None:
        sides.append(F.col(rule.measure) < rule.low)
    if rule.high is not None:
        sides.append(F.col(rule.measure) > rule.high)
    return reduce(lambda a, b: a | b, sides, F.lit(False))


def apply_quality_rules(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with its measures, ``failed_rules`` (names, in table order) and ``kept``
    (no rule failed).

    Every input row gives one output row. A null text counts as empty, and an empty text
    fails the length rule. Columns of ``docs`` named like a result are replaced.
    """
    failed = F.array_compact(F.array(*[F.when(_broken(r), F.lit(r.name)) for r in rules]))
    return _measured(docs, text).withColumn("failed_rules", failed).withColumn("kept", F.size("failed_rules") == 0)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document and whether it is fit
    for training."""
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        apply_quality_rules(read_documents(spark, tables_dir).select("doc_id", "text"))
        .withColumn("base_failed", base_failed)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & F.col("kept")).alias("kept"), "failed_rules",
        )
    )
