"""Tests for quality metrics against a Python reference, and for policies and ablations on known rule failures."""

import random
from collections import Counter

from foliolake.llm.quality import (
    BASE_POLICY,
    STRICT_POLICY,
    compute_rule_ablations,
    apply_policy,
    compute_quality_metrics,
    rule_bit,
)
from tests.builders import frame, collect_sorted
from tests.llm.corpus import documents, sort_rows, edge_case_rows

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
GOOD = (
    " ".join(f"{first}{second}ing" for first in "abcdefgh" for second in "klmnopqr")
    + "."
)


def compute_base_metrics(text):
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng, fragments = random.Random(1), [
        "a",
        "b",
        "A",
        "é😀",
        "#|",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(120)))) for n in range(300)
    ]
    rows += [
        *edge_case_rows(),
        (400, "a a a a"),
        (401, "a a a"),
        (402, "go on " * 20_000),
    ]
    metrics_df = compute_quality_metrics(documents(spark, rows))
    assert collect_sorted(metrics_df, "doc_id", *BASE_METRIC_COLUMNS) == sort_rows(
        (doc_id, *compute_base_metrics(text)) for doc_id, text in rows
    )
    assert "Python" not in metrics_df._jdf.queryExecution().executedPlan().toString()
    assert apply_policy(compute_quality_metrics(documents(spark, []))).isEmpty()


def test_all_policy_versions_apply_to_same_metrics(spark, scratch):
    texts = [
        GOOD,
        None,
        f"{GOOD} {GOOD}",
        GOOD.upper(),
        GOOD.replace("ing", "#ing"),
        GOOD + "..",
    ]
    metrics_df = scratch.table(
        compute_quality_metrics(documents(spark, enumerate(texts)))
    )
    assert [
        reasons
        for _, reasons in collect_sorted(
            apply_policy(metrics_df, STRICT_POLICY), "doc_id", "reasons"
        )
    ] == [
        [],
        ["too_few_words"],
        ["repeated_words"],
        ["capitals"],
        ["symbols"],
        ["truncated_lines"],
    ]
    assert collect_sorted(
        apply_policy(metrics_df).filter("kept"), "doc_id", "policy_version"
    ) == [(0, 2), (5, 2)]
    assert collect_sorted(
        apply_policy(metrics_df, BASE_POLICY).filter("kept"), "doc_id"
    ) == [(0,), (3,), (4,), (5,)]


def test_ablation_counts_documents_decided_by_single_rule(spark):
    too_few_words_bit, repeated_words_bit, symbols_bit = map(
        rule_bit, ["too_few_words", "repeated_words", "symbols"]
    )
    rows = [
        (too_few_words_bit, 5),
        (too_few_words_bit, 7),
        (too_few_words_bit | repeated_words_bit, 9),
        (too_few_words_bit | symbols_bit, 11),
        (symbols_bit, 100),
        (0, 200),
    ]
    ablations_df = compute_rule_ablations(
        frame(spark, "failures BIGINT, n_words BIGINT", rows), BASE_POLICY
    )
    assert collect_sorted(ablations_df.filter("n_failed > 0")) == [
        ("repeated_words", True, 1, 0, 0, too_few_words_bit),
        ("symbols", False, 2, 1, 100, too_few_words_bit),
        ("too_few_words", True, 4, 3, 23, repeated_words_bit | symbols_bit),
    ]
    assert compute_rule_ablations(
        frame(spark, "failures BIGINT, n_words BIGINT", [])
    ).isEmpty()


def test_line_metrics_ignore_leading_and_trailing_whitespace(spark):
    lines = ["- an item.", "• cut short...", "and again…", "no stop", "終わり。"]
    rows = [
        (width, "\n".join(line.center(width) + "\t\r" for line in lines))
        for width in (0, 500)
    ]
    actual = collect_sorted(
        compute_quality_metrics(documents(spark, rows)),
        "n_bullet_lines",
        "n_truncated_lines",
        "n_finished_lines",
    )
    assert actual == [(2, 2, 3)] * 2
