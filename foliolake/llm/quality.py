"""Quality filtering rules, with failures recorded in a bitmask.

The text is scanned once: every rule is evaluated, and its result is stored as one bit alongside the
underlying metrics. A policy is a versioned set of rules, represented as a mask. Applying another policy or
measuring a rule's impact then needs only bitwise operations on the metrics table. Uses only Spark SQL.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_or,
    btrim,
    col,
    concat_ws,
    count,
    endswith,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    startswith,
    struct,
    transform,
    when,
)

from foliolake.llm.columns import WHITE_SPACE, WORD_PATTERN, let, text_or_empty

# Each rule's failure condition, as SQL over the metrics. A rule's position determines its bit, so append new rules.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "too_many_words": "n_words > 100000",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "few_alphabetic_words": "100 * n_alphabetic_words < 80 * n_words",
    "capitals": "100 * n_capitals > 50 * word_chars",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "truncated_lines": "100 * n_truncated_lines > 30 * n_lines",
    "unfinished_lines": "100 * n_finished_lines < 12 * n_lines",
    "duplicate_text": "100 * distinct_line_chars < 70 * line_chars",
}


@dataclass(frozen=True)
class Policy:
    """The rules that a document must pass. Published versions are immutable."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum({rule_bit(rule) for rule in self.rules})

    def rejects(self) -> Column:
        """Return a predicate that is true for metrics rows that fail any of the policy's rules."""
        return col("failures").bitwiseAND(lit(self.mask)) != 0


BASE_POLICY = Policy(1, ("too_few_words", "repeated_words"))
STANDARD_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "odd_word_length",
        "symbols",
        "duplicate_text",
        "few_alphabetic_words",
        "capitals",
    ),
)
STRICT_POLICY = Policy(
    3,
    STANDARD_POLICY.rules
    + (
        "too_many_words",
        "duplicate_lines",
        "bullet_lines",
        "truncated_lines",
        "unfinished_lines",
    ),
)


def rule_bit(rule: str) -> int:
    """Return the rule's bit in the ``failures`` bitmask."""
    return 1 << list(RULES).index(rule)


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, the quality metrics and a ``failures`` bitmask of failed rules for each input row.

    A null or empty text has 0 for every metric and fails only ``too_few_words``. Duplicate rows are
    preserved. Write the result to a table before using it, to avoid recomputing the metrics.
    """
    text = text_or_empty()
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column, lines: Column) -> Column:
        trimmed_lines = transform(lines, lambda line: btrim(line, lit(WHITE_SPACE)))
        return let(
            trimmed_lines,
            lambda trimmed_lines: _compute_text_metrics(
                text, words, lines, trimmed_lines
            ),
        )

    metrics = let(
        words, lambda words: let(lines, lambda lines: build_metrics(words, lines))
    )
    bits = [
        when(expr(condition), rule_bit(rule)).otherwise(0).cast("long")
        for rule, condition in RULES.items()
    ]
    return documents.select("doc_id", inline(array(metrics))).withColumn(
        "failures", sum(bits[1:], bits[0])
    )


def apply_policy(metrics: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add ``policy_version``, ``kept`` and ``reasons`` (the names of the policy's rules that the row fails)."""
    reasons = [
        when(Policy(policy.version, (rule,)).rejects(), rule) for rule in policy.rules
    ]
    return metrics.withColumns(
        {
            "policy_version": lit(policy.version),
            "kept": ~policy.rejects(),
            "reasons": array_compact(array(*reasons).cast("array<string>")),
        }
    )


def compute_rule_ablations(
    metrics: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Measure each rule's impact under the policy, from a single aggregation of the metrics by failure bitmask.

    Returns, per ``rule``: whether it is ``in_policy``, how many documents fail it (``n_failed``), and how many
    documents and words fail it but no other policy rule (``n_decided``, ``words_decided``). These would be kept
    if the rule were removed from the policy, or dropped if it were added. ``co_failures`` is the bitmask of all
    other rules that fail together with it.
    """
    failure_counts = metrics.groupBy("failures").agg(
        count("*").alias("n"), F.sum("n_words").alias("words")
    )
    rules = [
        struct(lit(rule).alias("rule"), lit(rule_bit(rule)).cast("long").alias("bit"))
        for rule in RULES
    ]
    bit = col("bit")
    failures = col("failures")
    mask = lit(policy.mask)
    fails_rule = failures.bitwiseAND(bit) != 0
    is_only_failure = failures.bitwiseAND(bit.bitwiseOR(mask)) == bit
    return (
        failure_counts.select("*", inline(array(*rules)))
        .groupBy("rule", (bit.bitwiseAND(mask) != 0).alias("in_policy"))
        .agg(
            F.sum(when(fails_rule, col("n")).otherwise(0)).alias("n_failed"),
            F.sum(when(is_only_failure, col("n")).otherwise(0)).alias("n_decided"),
            F.sum(when(is_only_failure, col("words")).otherwise(0)).alias(
                "words_decided"
            ),
            bit_or(when(fails_rule, failures.bitwiseXOR(bit)).otherwise(0)).alias(
                "co_failures"
            ),
        )
    )


def _compute_text_metrics(
    text: Column, words: Column, lines: Column, trimmed_lines: Column
) -> Column:
    """Return a struct of metrics for a text, given its words and its non-blank lines, both raw and trimmed."""

    def count_chars(strings: Column) -> Column:
        return length(concat_ws("", strings))

    def count_matching_lines(
        predicate: Callable[[Column, Column], Column], markers: Iterable[str]
    ) -> Column:
        return size(
            F.filter(
                trimmed_lines,
                lambda line: reduce(
                    or_, [predicate(line, lit(marker)) for marker in markers]
                ),
            )
        )

    metrics = {
        "n_words": size(words),
        "word_chars": count_chars(words),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(
            size(words) > 3, _count_repeated_trigram_words(words)
        ).otherwise(0),
        "n_lines": size(lines),
        "line_chars": count_chars(lines),
        "distinct_line_chars": count_chars(array_distinct(lines)),
        "n_alphabetic_words": regexp_count(text, lit(r"\p{L}[^\x20\x09-\x0D]*")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_bullet_lines": count_matching_lines(startswith, "-*•‣◦"),
        "n_truncated_lines": count_matching_lines(endswith, ["...", "…"]),
        "n_finished_lines": count_matching_lines(endswith, ".!?\"'。！？"),
    }
    return struct(*[value.cast("long").alias(name) for name, value in metrics.items()])


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting makes equal trigrams adjacent. Sorting by hash first leaves only a few candidates to sort by text.
    """

    def sort_trigram_hashes(hashes: Column) -> Column:
        def pack_hash_and_start(start: Column) -> Column:
            trigram_hash = hashes[start].bitwiseXOR(
                shiftleft(hashes[start + 1], 1) + shiftleft(hashes[start + 2], 2)
            )
            return shiftleft(trigram_hash, 32) + start

        return sort_array(
            transform(sequence(lit(0), size(hashes) - 3), pack_hash_and_start)
        )

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", F.slice(words, start + 1, 3)).alias("words"),
            start.alias("start"),
        )

    packed = let(
        transform(words, lambda word: F.hash(word).cast("long")), sort_trigram_hashes
    )
    candidates = _filter_adjacent_duplicates(
        packed, lambda value: shiftright(value, 32)
    )
    repeated = _filter_adjacent_duplicates(
        sort_array(transform(candidates, unpack_trigram)),
        lambda trigram: trigram["words"],
    )
    covered_positions = transform(
        repeated, lambda trigram: sequence(trigram["start"], trigram["start"] + 2)
    )
    return size(array_distinct(flatten(covered_positions)))


def _filter_adjacent_duplicates(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items that have the same key as the previous or next item."""

    def select_duplicates(items: Column) -> Column:
        pair_starts = transform(
            items,
            lambda item, index: when(key(item) == key(get(items, index + 1)), index),
        )
        pair_indices = flatten(
            transform(array_compact(pair_starts), lambda index: array(index, index + 1))
        )
        return transform(array_distinct(pair_indices), lambda index: items[index])

    return let(items, select_duplicates)
