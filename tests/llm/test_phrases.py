"""Tests for phrase counts and collocation ranking against a brute-force reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from foliolake.llm.multikey import find_frequent_prefixes
from foliolake.llm.phrases import PhraseCounts, count_phrases, rank_collocations
from foliolake.llm.queries import read, top_collocations
from tests.builders import frame, collect_sorted
from tests.llm.corpus import sort_rows, edge_case_rows, with_colliding_columns


def count_phrases_reference(rows, max_words=5):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            totals[lang] += len(words)
            for length in range(1, max_words + 1):
                counts.update(
                    (lang, *words[start : start + length])
                    for start in range(len(words) - length + 1)
                )
    return counts, totals


def brute_force_top_phrases(rows, min_count=100, top_k=2000, subsumption_percent=100):
    counts, totals = count_phrases_reference(rows)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key) > 2 and count >= min_count
    }
    subsumed = {
        subphrase
        for (lang, *words), outer_count in candidates.items()
        for length in range(2, len(words))
        for start in range(len(words) - length + 1)
        if 100 * outer_count
        >= subsumption_percent
        * counts[subphrase := (lang, *words[start : start + length])]
    }
    scored = []
    for lang, *words in candidates.keys() - subsumed:
        count, total = counts[lang, *words], totals[lang]
        split_counts = [
            (counts[lang, *words[:k]], counts[lang, *words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            split_counts,
            key=lambda split: 1000 * count * total // (split[0] * split[1]),
        )
        scored.append(
            (
                lang,
                " ".join(words),
                count,
                left,
                right,
                total,
                1000 * count * total // (left * right),
            )
        )
    scored.sort(key=lambda row: (-row[6], -row[2], row[1].encode()))
    by_language = ([row for row in scored if row[0] == lang][:top_k] for lang in totals)
    return sort_rows(
        (row[0], rank, *row[1:])
        for top_rows in by_language
        for rank, row in enumerate(top_rows, 1)
    )


def corpus(spark, rows):
    return with_colliding_columns(
        frame(spark, "lang STRING, text STRING", rows).repartition(3)
    )


def make_skewed_rows():
    """Generate synthetic texts with a dominant bigram, a repeated passage, overlapping repeats and every delimiter."""
    rng = random.Random(6)
    words = ["Of the"] * 8 + ["a", "B", "c", "é", "É", "😀", "￮", "x-y", "no break"]
    delimiters = [" "] * 12 + [
        "\t",
        "  ",
        ".",
        ", ",
        ";",
        ":",
        "!",
        "?",
        "\n",
        "\v",
        "\f",
        "\r",
    ]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(delimiters) for _ in range(rng.randrange(80))
        )
        for _ in range(150)
    ]
    rows = [(rng.choice(["en", "en", "de", None, "und", ""]), text) for text in texts]
    rows += [("en", "all rights reserved by the owner of the site")] * 40 + [
        ("fr", "la " * 30)
    ]
    return rows + [("en", text) for _, text in edge_case_rows()]


@pytest.mark.parametrize("min_count", [1, 4, 30])
@pytest.mark.parametrize("n_keys", [0, 1, 500])
def test_frequent_prefix_counts_match_brute_force(n_keys, min_count):
    rng = np.random.default_rng(min_count)
    keys, weights = rng.geometric(0.4, (4, n_keys)), rng.integers(1, 4, n_keys)
    keys *= np.cumprod(rng.random(keys.shape) > 0.1, axis=0)
    expected = Counter()
    for key, weight in zip(keys.T.tolist(), weights):
        for length in range(1, np.count_nonzero(key) + 1):
            expected[tuple(key[:length])] += weight
    actual = [
        (tuple(keys[:length, index]), count)
        for index, length, count in zip(
            *find_frequent_prefixes(keys, weights, min_count)
        )
    ]
    assert sorted(actual) == sorted(
        entry for entry in expected.items() if entry[1] >= min_count
    )


@pytest.mark.parametrize(
    "per_route", [10**6, 60], ids=["one route", "many routes and hot phrases"]
)
def test_counts_and_collocations_match_brute_force(spark, per_route):
    rows = make_skewed_rows()
    counts, (expected, totals) = count_phrases(
        corpus(spark, rows), 3, suffixes_per_route=per_route
    ), count_phrases_reference(rows)
    assert collect_sorted(counts.phrases) == sort_rows(
        (lang, words, count) for (lang, *words), count in expected.items() if count >= 3
    )
    assert dict(collect_sorted(counts.totals)) == totals
    top_k, subsumption_percent = (2000, 100) if per_route == 60 else (25, 60)
    assert collect_sorted(
        rank_collocations(counts, top_k, subsumption_percent)
    ) == brute_force_top_phrases(rows, 3, top_k, subsumption_percent)


def test_scores_are_exact_beyond_64_bits(spark):
    count = 3 * 10**12 + 1
    left = 7 * 10**12 + 3
    right = 9 * 10**12 + 7
    total = 10**15 + 9
    rows = [("en", ["x"], left), ("en", ["y"], right), ("en", ["x", "y"], count)]
    phrases_df = spark.createDataFrame(
        rows, "lang string, words array<string>, count long"
    )
    ranked_df = rank_collocations(
        PhraseCounts(phrases_df, frame(spark, "lang STRING, n BIGINT", [("en", total)]))
    )
    assert collect_sorted(ranked_df) == [
        (
            "en",
            1,
            "x y",
            count,
            left,
            right,
            total,
            1000 * count * total // (left * right),
        )
    ]


@pytest.mark.parametrize(
    "rows", [[], [("en", None), (None, ""), ("en", "too rare to count")]]
)
def test_result_is_empty_without_frequent_phrases(spark, rows):
    assert rank_collocations(count_phrases(corpus(spark, rows))).isEmpty()


def test_top_collocations_match_brute_force_on_sample_corpus(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    expected = brute_force_top_phrases(
        collect_sorted(read(spark, data_dir, "documents"), "lang", "text")
    )
    result_df = top_collocations(spark, data_dir)
    assert {dtype for _, dtype in result_df.dtypes} == {"string", "bigint"}
    assert (
        expected
        and collect_sorted(
            result_df, "lang", "rank", "phrase", "a", "l", "r", "n", "score"
        )
        == expected
    )
