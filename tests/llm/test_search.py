"""Tests for BM25 search against a brute-force reference that scores every document for every query."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from foliolake.llm.postings import Postings, top_k_documents
from foliolake.llm.queries import benchmark_search, read
from foliolake.llm.search import Bm25, combine_indexes, read_index, search, write_index
from tests.builders import frame, collect_sorted
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    with_colliding_columns,
)


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_bm25(rows, queries, k=10, k1=8, b=90):
    term_counts = [
        (doc_id, counts) for doc_id, text in rows if (counts := Counter(tokenize(text)))
    ]
    n_docs = len(term_counts)
    total_length = sum(counts.total() for _, counts in term_counts)
    doc_freq = Counter(term for _, counts in term_counts for term in counts)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
        for term in doc_freq
    }
    length_norms = [
        100 - b + b * counts.total() * n_docs // total_length
        for _, counts in term_counts
    ]
    query_terms, results = defaultdict(set), []
    for item_id, text in queries:
        query_terms[item_id].update(tokenize(text))
    for item_id, terms in query_terms.items():
        scored = [
            (
                doc_id,
                sum(
                    idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * norm))
                    for t in terms
                    if t in tf
                ),
            )
            for (doc_id, tf), norm in zip(term_counts, length_norms)
        ]
        top_hits = sorted(scored, key=lambda hit: (-hit[1], hit[0] is None, hit[0]))[:k]
        results += [
            (item_id, rank, doc_id, score)
            for rank, (doc_id, score) in enumerate(top_hits, 1)
            if score > 0
        ]
    return sort_rows(results)


def make_queries_df(spark, queries, id_type="BIGINT"):
    return with_colliding_columns(
        frame(spark, f"item_id {id_type}, text STRING", queries)
    )


def make_random_postings(rng, n_documents, size, max_score):
    scores = rng.integers(0, max_score + 1, size)
    return Postings(
        np.sort(rng.choice(n_documents, size, replace=False)), scores, int(scores.max())
    )


@pytest.mark.parametrize(
    "longest_short", [0, 12, 100], ids=["all long", "mixed", "all short"]
)
def test_top_k_matches_exhaustive_scoring(longest_short):
    rng = np.random.default_rng(longest_short)
    for _ in range(300):
        posting_lists = [
            make_random_postings(rng, 60, rng.integers(1, 60), rng.choice([1, 3, 50]))
            for _ in range(rng.integers(0, 7))
        ]
        k, totals = int(rng.integers(1, 15)), np.zeros(60, np.int64)
        for postings in posting_lists:
            totals[postings.documents] += postings.scores
        expected = [
            (totals[doc_index], doc_index)
            for doc_index in np.argsort(-totals, kind="stable")[:k]
            if totals[doc_index]
        ]
        assert top_k_documents(posting_lists, k, longest_short).best == expected


def test_top_k_skips_most_entries_in_long_posting_lists():
    rng = np.random.default_rng(0)
    posting_lists = [make_random_postings(rng, 20_000, 15_000, 100) for _ in range(5)]
    posting_lists += [make_random_postings(rng, 20_000, 100, 5_000) for _ in range(10)]
    hybrid = top_k_documents(posting_lists, 10, 2_000)
    doc_at_a_time = top_k_documents(posting_lists, 10, 0)
    assert hybrid.best == doc_at_a_time.best
    assert hybrid.n_visited < 1_500 and 2 * hybrid.n_visited < doc_at_a_time.n_visited


@pytest.mark.parametrize(
    "shard_bytes, queries_per_block",
    [(1 << 20, 100), (900, 4)],
    ids=["whole", "in pieces"],
)
def test_rankings_match_brute_force(spark, tmp_path, shard_bytes, queries_per_block):
    rng = random.Random(5)
    rows = [
        (doc_id, "The " + random_text(doc_id % 70, rng.choice([2, 20, 90]), 60))
        for doc_id in range(150)
    ] + edge_case_rows()
    queries = [(n, random_text(200 + n, n, 80).upper()) for n in range(12)]
    queries += [
        (3, "w7, w7-w8"),
        (4, queries[4][1]),
        (20, None),
        (21, "unheard"),
        (22, "Été same"),
        (None, "the ID"),
    ]
    index = write_index(documents(spark, rows), str(tmp_path / "index"), shard_bytes)
    result_df = search(
        index, make_queries_df(spark, queries), queries_per_block=queries_per_block
    )
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted(result_df) == brute_force_bm25(rows, queries)


def test_stored_index_supports_custom_bm25_params_and_breaks_ties_by_lowest_id(
    spark, tmp_path
):
    rows = [(doc_id, "copy of one text") for doc_id in [None, *range(40, 0, -1)]] + [
        (50, "copy copy"),
        (51, "other"),
    ]
    write_index(documents(spark, rows), str(tmp_path / "index"), shard_bytes=100)
    queries = [("first", "one copy"), ("second", "other")]
    result_df = search(
        read_index(spark, str(tmp_path / "index")),
        make_queries_df(spark, queries, "STRING"),
        3,
        Bm25(12, 75),
    )
    assert collect_sorted(result_df) == brute_force_bm25(rows, queries, 3, 12, 75)
    assert collect_sorted(result_df, "doc_id") == [(1,), (2,), (3,), (51,)]


def test_combined_indexes_rank_as_single_corpus(spark, tmp_path):
    old_rows = [(doc_id, random_text(doc_id, 30, 40)) for doc_id in range(40)]
    new_rows = [(doc_id, random_text(doc_id, 8, 15)) for doc_id in range(35, 60)]
    crawls = enumerate([old_rows, new_rows, []])
    indexes = [
        write_index(documents(spark, rows), str(tmp_path / f"index{n}"), 900)
        for n, rows in crawls
    ]
    queries = [(n, random_text(300 + n, 4, 40)) for n in range(6)]
    combined_index = combine_indexes([combine_indexes(indexes[:2]), indexes[2]])
    assert collect_sorted(
        search(combined_index, make_queries_df(spark, queries))
    ) == brute_force_bm25(old_rows + new_rows, queries)


@pytest.mark.parametrize(
    "rows, items",
    [([], [(1, "a")]), ([(1, None), (2, "?")], [(1, "a")]), ([(1, "a")], [])],
)
def test_result_is_empty_without_indexed_terms_or_queries(spark, tmp_path, rows, items):
    assert search(
        write_index(documents(spark, rows), str(tmp_path / "index")),
        make_queries_df(spark, items),
    ).isEmpty()


def test_benchmark_search_matches_brute_force_on_sample_corpus(spark, test_data):
    data_dir = str(test_data / "sf0.001")
    rows = collect_sorted(read(spark, data_dir, "documents"), "doc_id", "text")
    queries = collect_sorted(read(spark, data_dir, "benchmark"))
    assert collect_sorted(benchmark_search(spark, data_dir)) == brute_force_bm25(
        rows, queries
    )
