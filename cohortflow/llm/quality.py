"""Rule-based quality filter: text statistics against a table of thresholds.

The whole check is one projection of built-in expressions, so it runs inside
the scan of the corpus and shuffles nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.words import WORD, bind, words

SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with",
    "der", "die", "und", "das", "den", "von", "zu", "ist", "ein", "nicht",
    "le", "la", "les", "et", "des", "un", "une", "est", "que", "pour",
    "el", "los", "las", "y", "del", "por", "con", "se", "de", "en",
)


@dataclass(frozen=True)
class Rule:
    """A document passes while ``low <= measure <= high``."""

    name: str
    measure: str
    low: float = float("-inf")
    high: float = float("inf")


# Ratios are per word, but for lines. They follow the filters published for web corpora.
RULES = (
    Rule("word_length", "word_chars / n_words", 2.0, 12.0),
    Rule("symbols", "n_symbols / n_words", high=0.1),
    Rule("stop_words", "n_stop_words / n_words", low=0.01),
    Rule("repeated_lines", "n_dup_lines / n_lines", high=0.5),
    Rule("capitals", "n_capitals / word_chars", high=0.5),
)


def _repeat_words(tokens: Column, window: int = 3) -> Column:
    """How many words lie in a run of ``window`` words that the text holds twice or more."""

    def covered(runs: Column) -> Column:
        # Sorted by hash, equal runs are neighbours; their positions are then walked in order.
        same = lambda r, i: F.get(runs, i)["run"] == r["run"]
        repeated = F.filter(runs, lambda r, i: same(r, i - 1) | same(r, i + 1))
        return bind(
            F.sort_array(F.transform(repeated, lambda r: r["at"])),
            lambda at: F.aggregate(
                F.transform(at, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - p, F.lit(window)))),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )

    def count(runs: Column) -> Column:
        placed = F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at")))
        # Most texts repeat nothing, which costs less to see than to sort.
        return F.when(F.size(F.array_distinct(runs)) < F.size(runs), bind(F.sort_array(placed), covered)).otherwise(0)

    starts = F.sequence(F.lit(0), F.size(tokens) - window)
    runs = F.transform(starts, lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(window)]))
    return F.when(F.size(tokens) > window, bind(runs, count)).otherwise(0)


def text_statistics(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """A struct of counts over the whole text; all zero for NULL or blank text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    only = lambda kind: F.length(F.regexp_replace(text, f"{kind}+", "")).cast("long")

    def counts(tokens: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            only(f"[^{SYMBOLS}]").alias("n_symbols"),
            bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeat_words(tokens).cast("long").alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            F.size(F.filter(tokens, lambda w: F.lower(w).isin(*stop_words))).cast("long").alias("n_stop_words"),
            only(r"\P{Lu}").alias("n_capitals"),
        )

    return bind(words(text), counts)


def apply_quality_rules(
    documents: DataFrame,
    text: str = "text",
    rules: Sequence[Rule] = RULES,
    min_words: int = 50,
    max_repeat_share: float = 0.5,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """``documents`` with a struct ``quality``: the statistics, ``base_failed``, ``failed_rules`` and ``kept``.

    A document fails the base check if it has under ``min_words`` words or more
    than ``max_repeat_share`` of them in repeated runs; it is kept if it passes
    that and every rule. NULL, empty and blank texts have no words and fail. An
    input column named ``quality`` is replaced; rows are never dropped here.
    """

    def judged(q: Column) -> Column:
        def broken(rule: Rule) -> Column:
            above, below = rule.measure.split(" / ")
            ratio = F.try_divide(q[above].cast("double"), q[below].cast("double"))
            return F.when((ratio < rule.low) | (ratio > rule.high), F.lit(rule.name))

        base_failed = (q["n_words"] < min_words) | (q["n_repeat_words"] > max_repeat_share * q["n_words"])
        failed = F.array_compact(F.array(*[broken(r) for r in rules])) if rules else F.array().cast("array<string>")
        return (
            q.withField("base_failed", base_failed)
            .withField("failed_rules", failed)
            .withField("kept", ~base_failed & (F.size(failed) == 0))
        )

    # One expression: a filter on a part of it does not measure the text again for each rule.
    return documents.withColumn("quality", bind(text_statistics(F.col(text), stop_words), judged))
