"""Test the HMM forward-backward algorithm against path enumeration, and scores against unigram counts."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from foliolake.llm.hmm import Hmm, expected_counts, log10_likelihoods
from foliolake.llm.language_model import (
    SMOOTHING,
    encode_corpus,
    frequent_words,
    score_corpus,
    train_model,
)
from foliolake.llm.storage import StepScratch
from tests.builders import frame, collect_sorted
from tests.llm.corpus import documents, sort_rows, edge_case_rows


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(1)
    model = Hmm(
        rng.dirichlet(np.ones(3)),
        rng.dirichlet(np.ones(3), 3),
        rng.dirichlet(np.ones(4), 3),
    )
    sequences = [[2], [0, 3, 1, 1, 2], [3, 0], [1, 1, 1, 0, 2]]
    likelihoods = []
    counts = Hmm(np.zeros(3), np.zeros((3, 3)), np.zeros((3, 4)))
    for symbols in sequences:
        paths = map(np.array, itertools.product(range(3), repeat=len(symbols)))
        events = [(path[0], (path[:-1], path[1:]), (path, symbols)) for path in paths]
        path_probs = [
            math.prod(table[indices].prod() for table, indices in zip(model, event))
            for event in events
        ]
        likelihoods.append(sum(path_probs))
        for event, path_prob in zip(events, path_probs):
            for table, indices in zip(counts, event):
                np.add.at(table, indices, path_prob / likelihoods[-1])
    symbols, offsets = np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    assert log10_likelihoods(model, symbols, offsets) == pytest.approx(
        np.log10(likelihoods)
    )
    for actual, expected in zip(expected_counts(model, symbols, offsets), counts):
        assert actual == pytest.approx(expected)


def test_counts_are_exact_and_single_state_hmm_matches_unigram_model(spark):
    rows = [
        *edge_case_rows(),
        (10, "The the THE unseen"),
        (11, "the same cat"),
        (20, None),
    ]
    corpus = encode_corpus(documents(spark, rows), held_out=col("doc_id") % 10 == 0)
    scored_df = score_corpus(
        corpus, train_model(corpus, n_states=1, n_iterations=1, n_frequent=50)
    )
    tokenized_rows = [
        (doc_id, doc_id in (10, 20), [*(text or "").encode().lower().split(), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for _, held_out, words in tokenized_rows
        if not held_out
        for token in words
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = sort_rows(
        (
            doc_id,
            held_out,
            len(words),
            sum(word in counts for word in words),
            counts.total(),
        )
        + (sum(math.log10((counts[word] + 0.1) / smoothed_total) for word in words),)
        * 2
        for doc_id, held_out, words in tokenized_rows
    )
    actual = collect_sorted(scored_df.drop("perplexity"))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert np.array([row[5:] for row in actual]) == pytest.approx(
        np.array([row[5:] for row in expected]), rel=1e-6
    )


@pytest.mark.parametrize("n_words", [1, 40, 250, 1000])
def test_frequent_words_match_full_sort(spark, n_words):
    counts = [(f"word{rank}", 1 + 200 // rank) for rank in range(1, 400)]
    counts_df = frame(
        spark, "word STRING, n BIGINT", [*counts, ("long" * 20, 10**12)]
    ).repartition(5)
    expected = [
        word for word, _ in sorted(counts, key=lambda count: (-count[1], count[0]))
    ]
    assert frequent_words(counts_df, n_words, StepScratch(spark)) == expected[:n_words]


def test_hidden_states_learn_topics_and_outperform_unigram_model(spark):
    rng = random.Random(2)
    rows = [
        (n, " ".join(f"{'ab'[n % 2]}{rng.randrange(20)}" for _ in range(100)))
        for n in range(300)
    ]
    corpus = encode_corpus(documents(spark, rows), held_out=col("doc_id") < 30)
    scored_df = score_corpus(
        corpus, train_model(corpus, n_states=4, n_iterations=4)
    ).filter("held_out")
    gains = [
        (score - base_score) / n_tokens
        for score, base_score, n_tokens in collect_sorted(
            scored_df, "score", "base_score", "n_tokens"
        )
    ]
    # Knowing the topic halves the effective vocabulary, so log10(2) is the upper bound on the per-token gain.
    assert 0.2 < np.mean(gains) < math.log10(2)


def test_long_document_contributes_one_initial_state_count(spark):
    # The state that emits "b" could only get a start count if the document were split within the long run of "b".
    text = "a " * 50 + "b " * 5_000
    model = train_model(
        encode_corpus(documents(spark, [(1, text)])), n_states=2, n_iterations=4
    )
    assert sorted(model.hmm.start * (1 + 2 * SMOOTHING)) == pytest.approx(
        [SMOOTHING, 1 + SMOOTHING], abs=0.01
    )


def test_model_trained_on_empty_corpus_assigns_probability_one(spark):
    empty_corpus = encode_corpus(documents(spark, []))
    model = train_model(empty_corpus, n_iterations=1)
    assert score_corpus(empty_corpus, model).isEmpty()
    scored_df = score_corpus(encode_corpus(documents(spark, [(1, "new words")])), model)
    assert collect_sorted(scored_df, "n_tokens", "n_known", "base_score", "score") == [
        (3, 0, 0.0, pytest.approx(0))
    ]
