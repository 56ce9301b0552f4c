"""Test language identification against exact kernel ridge regression and on held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, concat_ws

from foliolake.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_classifier,
)
from foliolake.llm.queries import predicted_languages, read
from tests.builders import frame, collect_sorted
from tests.llm.corpus import documents, edge_case_rows

LABELLED_ROWS = [
    ("abab baba abba", "ab"),
    ("abab baba abba", "ab"),
    ("xyxy yxxy", "xy"),
    ("12", "no"),
    (None, "ab"),
]


@pytest.fixture(scope="module")
def classifier(spark):
    return train_classifier(
        frame(spark, "text STRING, lang STRING", [*LABELLED_ROWS, ("qqq", None)])
    )


def test_predicts_language_of_held_out_documents(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    held_out_df = (
        predicted_languages(spark, data_dir)
        .join(read(spark, data_dir, "documents"), "doc_id")
        .filter("held_out")
    )
    is_correct, scores = zip(
        *collect_sorted(
            held_out_df.select(col("lang") == col("lang_pred"), "score").toDF(
                "right", "score"
            )
        )
    )
    assert len(is_correct) > 250 and np.mean(is_correct) > 0.99
    assert 0 <= min(scores) and max(scores) <= 1 and np.median(scores) > 0.9


def test_trains_only_on_labelled_texts_with_letters(spark, classifier):
    assert classifier.languages == ("ab", "xy")
    rows = [(1, "12 " * 9000 + "YXXY"), (2, "Baab!"), (3, "12 + 34"), *edge_case_rows()]
    predictions = collect_sorted(
        identify_languages(documents(spark, rows), classifier),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [language for _, language, _ in predictions[:2]] == ["xy", "ab"] and len(
        predictions
    ) == len(rows)
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0.0) for doc_id in (3, 901, 902, 903)
    ]


def test_drops_texts_below_min_language_score(spark, classifier):
    docs_df = documents(
        spark, [(1, "abba"), (2, "abab baba abba xyxy yxxy"), (3, None), (4, "42")]
    )
    assert collect_sorted(
        filter_by_language_score(docs_df, classifier, min_score=0.8), "doc_id", "score"
    ) == [(1, "extra")]
    assert identify_languages(documents(spark, []), classifier).isEmpty()


def test_untrained_classifier_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    untrained = train_classifier(frame(spark, "text STRING, lang STRING", []))
    docs_df = documents(spark, [(1, "abba"), (2, "42")])
    assert (
        collect_sorted(identify_languages(docs_df, untrained), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert collect_sorted(filter_by_language_score(docs_df, untrained), "doc_id") == [
        (1,)
    ]


def test_scores_match_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    def hash_ngrams(text):
        data = f" {text} ".encode()
        ngrams = {
            data[start : start + length]
            for length in range(1, 5)
            for start in range(len(data))
        }
        return {
            int.from_bytes(ngram, "big") * 0x9E3779B1 % 2**32 >> 17 for ngram in ngrams
        }

    def cosine_kernel(left, right):
        left_features = hash_ngrams(left)
        right_features = hash_ngrams(right)
        return (
            len(left_features & right_features)
            / (len(left_features) * len(right_features)) ** 0.5
        )

    train_rows = [
        ("the cat sat", "en"),
        ("on the mat", "en"),
        ("el gato", "es"),
        ("la casa", "es"),
        ("le chat", "fr"),
    ]
    train_texts = [text for text, _ in train_rows]
    test_texts = ["the hat", "la gata", "le mat", "cat chat gato"]
    targets = np.eye(3)[[0, 0, 1, 1, 2]]
    gram, test_kernel = (
        [[cosine_kernel(a, b) for b in train_texts] for a in texts]
        for texts in (train_texts, test_texts)
    )
    outputs = np.maximum(
        test_kernel @ np.linalg.solve(gram + 0.01 * np.eye(5), targets), 0
    )

    model = train_classifier(frame(spark, "text STRING, lang STRING", train_rows))
    predictions = collect_sorted(
        identify_languages(documents(spark, enumerate(test_texts)), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [language for _, language, _ in predictions] == [
        model.languages[index] for index in outputs.argmax(axis=1)
    ]
    assert [score for *_, score in predictions] == pytest.approx(
        outputs.max(axis=1) / outputs.sum(axis=1), abs=1e-4
    )


def test_score_stays_high_for_multi_megabyte_monolingual_documents(spark, test_data):
    corpus_df = read(spark, str(test_data / "sf0.1"), "documents")
    long_docs_df = corpus_df.groupBy("lang").agg(
        concat_ws("\n", collect_list("text")).alias("text")
    )
    predictions_df = identify_languages(
        long_docs_df, train_classifier(corpus_df, rows_per_language=100)
    )
    rows = collect_sorted(
        predictions_df.withColumn("text", F.length("text")),
        "lang",
        "lang_pred",
        "text",
        "score",
    )
    assert len(rows) == 4 and all(
        lang == lang_pred and size > 2e6 and score > 0.9
        for lang, lang_pred, size, score in rows
    )
