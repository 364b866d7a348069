"""Rule-based quality filtering. Metrics are computed once per text, and each rule sets one bit in a failure bitmask.

A policy is a mask over those bits, so a stored metrics table supports policy evaluation, rule ablations and version
comparisons without rescanning the text. Only built-in Spark expressions are used.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    count,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from vouchline.llm.documents import WORD_PATTERN, let, text, words
from vouchline.llm.execution import materialize

# Failure predicate for each rule, given a document's metrics. A rule's position determines its bit in stored metrics
# tables, so new rules and new thresholds must be appended at the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_few_words": lambda m: m["n_words"] < 50,
    "repeated_phrases": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "many_symbols": lambda m: 100 * m["n_symbols"] > 10 * m["n_words"],
    "repeated_lines": lambda m: (100 * m["n_dup_lines"] > 30 * m["n_lines"])
    & (100 * m["dup_line_chars"] > 30 * m["line_chars"]),
    "odd_word_length": lambda m: ~m["word_chars"].between(
        2 * m["n_words"], 12 * m["n_words"]
    ),
    "mostly_capitals": lambda m: 100 * m["n_capitals"] > 50 * m["n_letters"],
    "few_letters": lambda m: 100 * m["n_letters"] < 50 * m["word_chars"],
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules. A document that fails any of them is rejected."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def keeps(self, failure_bits: Column) -> Column:
        return failure_bits.bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy(1, ("too_few_words", "repeated_phrases"))
PROSE_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "mostly_capitals",
        "few_letters",
    ),
)


def compute_quality_metrics(
    docs: DataFrame, output_path: str | None = None
) -> DataFrame:
    """Write and return ``doc_id``, the quality metrics and ``failure_bits`` for each row of ``docs``.

    ``output_path`` must not already exist and defaults to a new shared directory. A null or empty text has 0 for every
    metric and fails ``too_few_words``. Rows are evaluated independently, so duplicate rows and null ids are processed
    like any other. A value exactly on a threshold passes. Other columns are dropped.
    """
    metrics_struct = let(
        _compute_metrics(text()),
        lambda measured: measured.withField("failure_bits", _failure_bits(measured)),
    )
    return materialize(
        docs.select("doc_id", inline(array(metrics_struct))), output_path
    )


def apply_policy(metrics: DataFrame, policy: QualityPolicy = PROSE_POLICY) -> DataFrame:
    """Evaluate ``policy`` on a metrics table, adding ``kept``, ``failed_rules`` and ``policy_version``."""
    bits = col("failure_bits")
    failed_rules = [
        when(bits.bitwiseAND(RULE_BITS[name]) != 0, name) for name in policy.rules
    ]
    return metrics.withColumns(
        {
            "kept": policy.keeps(bits),
            "failed_rules": array_compact(array(*failed_rules)).cast("array<string>"),
            "policy_version": lit(policy.version),
        }
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``policy``, unchanged. Rules are evaluated inline, with no shuffle."""
    return docs.filter(policy.keeps(let(_compute_metrics(text()), _failure_bits)))


def rule_ablations(
    metrics: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """For each rule of ``policy``, count the failing documents and the documents and words regained by removing it.

    ``implied_bits`` is the bitmask of rules failed by all of the failing documents. Empty input returns no rows.
    """
    rules = [
        struct(lit(name).alias("rule"), lit(RULE_BITS[name]).alias("bit"))
        for name in policy.rules
    ]
    fails_rule = "failure_bits & bit <> 0"
    fails_only_rule = f"failure_bits & {policy.mask} = bit"
    return (
        _aggregate_by_failure_bits(metrics)
        .select("*", inline(array(*rules)))
        .groupBy("rule")
        .agg(
            expr(f"sum(if({fails_rule}, documents, 0)) AS failing_documents"),
            expr(f"sum(if({fails_only_rule}, documents, 0)) AS regained_documents"),
            expr(f"sum(if({fails_only_rule}, words, 0)) AS regained_words"),
            expr(f"bit_and(failure_bits) FILTER (WHERE {fails_rule}) AS implied_bits"),
        )
    )


def compare_policies(
    metrics: DataFrame, old: QualityPolicy, new: QualityPolicy
) -> DataFrame:
    """Count ``documents`` and ``words`` for each observed combination of ``kept_before`` and ``kept_after``."""
    bits = col("failure_bits")
    by_outcome = _aggregate_by_failure_bits(metrics).groupBy(
        old.keeps(bits).alias("kept_before"), new.keeps(bits).alias("kept_after")
    )
    return by_outcome.agg(
        F.sum("documents").alias("documents"), F.sum("words").alias("words")
    )


def _aggregate_by_failure_bits(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("failure_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )


def _failure_bits(measured: Column) -> Column:
    bits = (
        when(predicate(measured), RULE_BITS[name]).otherwise(0)
        for name, predicate in RULES.items()
    )
    return reduce(operator.add, bits).cast("long")


def _compute_metrics(content: Column) -> Column:
    def count_matching_chars(pattern: str) -> Column:
        return length(content) - length(regexp_replace(content, pattern, ""))

    def total_length(strings: Column) -> Column:
        return length(array_join(strings, ""))

    def build_metrics_struct(all_words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(all_words),
            "word_chars": total_length(all_words),
            "n_symbols": count_matching_chars("[#*$%&|<>]+"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_trigram_words(all_words),
            "n_lines": size(lines),
            "line_chars": total_length(lines),
            "dup_line_chars": total_length(lines) - total_length(array_distinct(lines)),
            "n_letters": count_matching_chars(r"[\p{L}\p{M}]+"),
            "n_capitals": count_matching_chars(r"\p{Lu}+"),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    non_blank_lines = F.filter(
        split(content, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        words(content),
        lambda all_words: let(
            non_blank_lines, lambda lines: build_metrics_struct(all_words, lines)
        ),
    )


def _count_repeated_trigram_words(all_words: Column) -> Column:
    """Count words covered by a repeated trigram. Sorting makes duplicates adjacent, so n words take O(n log n)."""

    def build_trigram(word: Column, i: Column) -> Column:
        return struct(
            concat_ws(" ", word, all_words[i + 1], all_words[i + 2]).alias("phrase"),
            i.alias("place"),
        )

    def find_duplicate_positions(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            prev_phrase, next_phrase = (
                get(sorted_trigrams, i + offset)["phrase"] for offset in (-1, 1)
            )
            return (trigram["phrase"] == prev_phrase) | (
                trigram["phrase"] == next_phrase
            )

        return sort_array(F.filter(sorted_trigrams, is_duplicate)["place"])

    def count_covered_words(positions: Column) -> Column:
        new_word_counts = transform(
            positions,
            lambda position, i: least(lit(3), position - get(positions, i - 1)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    trigrams = transform(
        F.slice(all_words, 1, greatest(size(all_words) - 2, lit(0))), build_trigram
    )
    return let(let(sort_array(trigrams), find_duplicate_positions), count_covered_words)
