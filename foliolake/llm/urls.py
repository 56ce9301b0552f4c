"""Rule-based URL filtering, with a fallback to logistic regression on hashed character n-grams.

The model is trained with MLlib on a small labelled table. Its weights are then inlined as an array literal, so
classifying a crawl is a single Spark SQL projection, with no shuffle and no Python UDF.
"""

from __future__ import annotations

import json
import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    coalesce,
    col,
    concat,
    exp,
    flatten,
    from_json,
    lit,
    pmod,
    regexp_extract,
    sequence,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from foliolake.llm.columns import let, temp_column_name, text_or_empty
from foliolake.llm.storage import StepScratch

ALLOW, BLOCK = "allow", "block"
N_BUCKETS = 1 << 16

_NGRAM_LENGTHS = (3, 4, 5)
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlClassifier:
    """A logistic regression model: the intercept and the weights of the n-gram buckets seen in training."""

    intercept: float
    weights: dict[int, float]

    def block_probability(self, host: Column, path: Column) -> Column:
        weights_json = json.dumps(
            [self.weights.get(bucket, 0.0) for bucket in range(N_BUCKETS)]
        )
        weights = from_json(lit(weights_json), "array<double>")
        logit = aggregate(
            ngram_buckets(host, path),
            lit(self.intercept),
            lambda acc, bucket: acc + weights[bucket],
        )
        return 1 / (1 + exp(-logit))


def url_host() -> Column:
    """Extract the text from the first ``://`` of ``url`` up to ``/``, ``?`` or ``#``, lowercasing A-Z; else empty."""
    host = regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path() -> Column:
    """Extract the path of ``url``: the text after the host, up to ``?`` or ``#``."""
    return regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, 2)


def ngram_buckets(host: Column, path: Column) -> Column:
    """Hash UTF-8 byte n-grams to distinct buckets. Host and path each get their own boundary markers and seed."""

    def hash_part(part: Column, seed: int) -> Column:
        def hash_ngrams_at(text: Column, start: Column) -> Column:
            hashes = [
                F.hash(lit(seed), substring(text, start, length))
                for length in _NGRAM_LENGTHS
            ]
            return array(*[pmod(value, lit(N_BUCKETS)) for value in hashes])

        def hash_all_ngrams(text: Column) -> Column:
            return flatten(
                transform(
                    sequence(lit(1), F.length(text) - 1),
                    lambda i: hash_ngrams_at(text, i),
                )
            )

        return let(concat(lit("^"), part, lit("$")).cast("binary"), hash_all_ngrams)

    return array_union(hash_part(host, 1), hash_part(path, 2))


def train_url_classifier(
    labelled_df: DataFrame, rows_per_class: int = 5000, l2: float = 0.001
) -> UrlClassifier:
    """Train on ``url`` and the boolean label ``blocked``, sampling up to ``rows_per_class`` rows per class by hash.

    Unlabelled and duplicate rows are dropped. If only one class remains, the classifier always predicts that
    class, and if no rows remain it allows every URL.
    """
    distinct_df = labelled_df.select(
        text_or_empty("url").alias("url"), "blocked"
    ).distinct()
    allowed, blocked = (
        distinct_df.filter(col("blocked") == label)
        .orderBy(xxhash64("url"), "url")
        .limit(rows_per_class)
        for label in (False, True)
    )
    buckets = ngram_buckets(url_host(), url_path()).cast("array<string>")
    scratch = StepScratch(labelled_df.sparkSession)
    train_df = scratch.table(
        allowed.union(blocked).select(
            buckets.alias("buckets"), col("blocked").cast("double")
        )
    )
    labels = {row["blocked"] for row in train_df.select("blocked").distinct().collect()}
    classifier = (
        _fit_classifier(train_df, l2)
        if len(labels) == 2
        else UrlClassifier(math.inf if 1.0 in labels else -math.inf, {})
    )
    scratch.clear()
    return classifier


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` (null if none), ``block_probability`` and ``verdict``.

    The longest matching rule takes precedence, with ties going to a block rule. If none matches, the URL is blocked
    when its probability is at least ``threshold``. The rules compile to one expression, so use hundreds at most.
    A null URL, or one without ``://``, has an empty host and path and falls through to the classifier.
    """
    rule_col = temp_column_name("rule")
    host = col("host")
    path = col("path")
    matched_rule = col(rule_col)
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    longest_match = coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )
    predicted = when(col("block_probability") >= threshold, BLOCK).otherwise(ALLOW)
    return (
        pages.withColumns({"host": url_host(), "path": url_path()})
        .withColumns(
            {
                rule_col: longest_match,
                "block_probability": classifier.block_probability(host, path),
            }
        )
        .withColumns(
            {
                "rule": matched_rule["name"],
                "verdict": coalesce(matched_rule["verdict"], predicted),
            }
        )
        .drop(rule_col)
    )


def _fit_classifier(df: DataFrame, l2: float) -> UrlClassifier:
    vectorizer = CountVectorizer(
        inputCol="buckets", outputCol="features", vocabSize=N_BUCKETS, binary=True
    ).fit(df)
    regression = LogisticRegression(
        labelCol="blocked", regParam=l2, standardization=False, maxIter=50
    )
    model = regression.fit(vectorizer.transform(df))
    weights = zip(
        map(int, vectorizer.vocabulary), model.coefficients.toArray().tolist()
    )
    return UrlClassifier(model.intercept, dict(weights))
