"""Tests for URL parsing, rule matching, and classifier predictions on unseen hosts."""

import random

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32

from foliolake.llm.url_labels import ALLOWED_SITES, build_labelled_urls
from foliolake.llm.urls import (
    ALLOW,
    BLOCK,
    N_BUCKETS,
    UrlRule,
    classify_urls,
    train_url_classifier,
)
from tests.builders import frame, collect_sorted
from tests.llm.corpus import with_colliding_columns

LABELLED_URLS_SCHEMA = "url STRING, blocked BOOLEAN"


def pages(spark, urls):
    return with_colliding_columns(
        frame(spark, "page_id BIGINT, url STRING", enumerate(urls))
    )


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        UrlRule(ALLOW, "com"),
        UrlRule(BLOCK, "shop.com", "/en/"),
        UrlRule(ALLOW, "www.shop.com", "/en/"),
    ]
    rules += [UrlRule(ALLOW, "tie.com"), UrlRule(BLOCK, "tie.com")]
    expected = {
        "http://A.Shop.COM/en/1?q=/x#y": ("a.shop.com", "/en/1", "shop.com/en/", BLOCK),
        "https://www.shop.com/en/#top": (
            "www.shop.com",
            "/en/",
            "www.shop.com/en/",
            ALLOW,
        ),
        "http://myshop.com/en/": ("myshop.com", "/en/", "com/", ALLOW),
        "http://shop.com/EN/": ("shop.com", "/EN/", "com/", ALLOW),
        "http://tie.com/": ("tie.com", "/", "tie.com/", BLOCK),
        "http://shop.com?to=http://b.com/": ("shop.com", "", None, BLOCK),
        "x\n://É.org/a\nb": ("É.org", "/a\nb", None, BLOCK),
        "http://long.org/"
        + "é" * 50_000: ("long.org", "/" + "é" * 50_000, None, BLOCK),
        "shop.com/en/": ("", "", None, BLOCK),
        "": ("", "", None, BLOCK),
        None: ("", "", None, BLOCK),
    }
    block_all_classifier = train_url_classifier(
        frame(
            spark,
            LABELLED_URLS_SCHEMA,
            [("http://a/", True), (None, True), ("b", None)],
        )
    )
    classified_df = classify_urls(pages(spark, expected), block_all_classifier, rules)
    assert [
        row[1:]
        for row in collect_sorted(
            classified_df, "page_id", "host", "path", "rule", "verdict"
        )
    ] == list(expected.values())
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()


def test_unseen_urls_are_classified_by_ngrams(spark):
    rng = random.Random(3)

    def make_labelled_url(blocked):
        host = rng.choice(
            ["casino", "pills", "news"] if blocked else ["news", "library"]
        )
        path = "article"
        path = "free-money" if blocked and host == "news" else path
        return (
            f"http://{host}{rng.randrange(10**6)}.example.org/{path}/{rng.randrange(999)}",
            blocked,
        )

    train_rows, holdout_rows = (
        [make_labelled_url(n % 4 == 0) for n in range(size)] for size in (300, 100)
    )
    classifier = train_url_classifier(
        frame(spark, LABELLED_URLS_SCHEMA, train_rows + train_rows[:9]),
        rows_per_class=150,
    )
    predictions = collect_sorted(
        classify_urls(pages(spark, [url for url, _ in holdout_rows]), classifier),
        "page_id",
        "verdict",
    )
    assert [verdict == BLOCK for _, verdict in predictions] == [
        blocked for _, blocked in holdout_rows
    ]


def test_untrained_classifier_allows_all_urls(spark):
    untrained = train_url_classifier(frame(spark, LABELLED_URLS_SCHEMA, []))
    assert (
        collect_sorted(
            classify_urls(pages(spark, ["http://a/", None]), untrained), "verdict"
        )
        == [(ALLOW,)] * 2
    )
    assert classify_urls(pages(spark, []), untrained).isEmpty()


def test_classifier_generalizes_to_hosts_and_paths_of_held_out_sites(spark):
    labelled_df = build_labelled_urls(spark)
    is_holdout = crc32("site") % 4 == 0
    classified_df = classify_urls(
        labelled_df.filter(is_holdout),
        train_url_classifier(labelled_df.filter(~is_holdout)),
    )
    correct_by_category = {}
    for site, blocked, verdict in collect_sorted(
        classified_df, "site", "blocked", "verdict"
    ):
        category = (
            "ordinary" if not blocked else "path" if site in ALLOWED_SITES else "host"
        )
        correct_by_category.setdefault(category, []).append(
            blocked == (verdict == BLOCK)
        )
    accuracies = {
        category: np.mean(correct) for category, correct in correct_by_category.items()
    }
    assert len(accuracies) == 3 and min(accuracies.values()) >= 0.75, accuracies


def test_probabilities_match_converged_logistic_regression(spark):
    labelled_df, l2 = build_labelled_urls(spark), 0.01
    classifier = train_url_classifier(labelled_df, l2=l2)
    predictions = collect_sorted(
        classify_urls(labelled_df, classifier),
        "host",
        "path",
        "blocked",
        "block_probability",
    )
    ngrams = [
        (row_index, seed, f"^{part}$"[start : start + length])
        for row_index, (host, path, *_) in enumerate(predictions)
        for seed, part in ((1, host), (2, path))
        for start in range(len(part) + 1)
        for length in (3, 4, 5)
    ]
    hashed_df = frame(spark, "row INT, seed INT, ngram STRING", ngrams).select(
        "row", F.hash("seed", "ngram")
    )
    row_indices, hashes = np.array(hashed_df.collect()).T
    buckets, column_indices = np.unique(hashes % N_BUCKETS, return_inverse=True)
    features = np.zeros((len(predictions), len(buckets)))
    features[row_indices, column_indices] = 1
    weights = np.array([classifier.weights[bucket] for bucket in buckets])
    labels, probabilities = np.array([row[2:] for row in predictions]).T
    assert np.allclose(
        probabilities, 1 / (1 + np.exp(-features @ weights - classifier.intercept))
    )
    gradient = features.T @ (probabilities - labels) / len(predictions) + l2 * weights
    assert np.abs(gradient).max() < 1e-3


def test_classification_preserves_duplicate_rows(spark):
    pages_df = pages(spark, ["http://a.net/"])
    classified_df = classify_urls(
        pages_df.union(pages_df),
        train_url_classifier(frame(spark, LABELLED_URLS_SCHEMA, [])),
        [UrlRule(BLOCK, "net")],
    )
    assert collect_sorted(classified_df, "page_id", "verdict") == [(0, BLOCK)] * 2
