"""Test suffix arrays and benchmark contamination matching against brute-force references."""

import random
import re

import numpy as np
import pytest

from foliolake.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    longest_matches,
)
from foliolake.llm.suffix_array import SuffixArray
from tests.builders import frame, collect_sorted
from tests.llm.corpus import documents, sort_rows, edge_case_rows, random_text

COLUMNS = ["doc_id", "n_words", "hit_words", "n_hit", "item_ids", "contaminated"]


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(rows, items, ngram_size=13):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ids = ngram_index.setdefault(
                tuple(words[start : start + ngram_size]), set()
            )
            ids.add("" if item_id is None else str(item_id))
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        hits = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if ids := ngram_index.get(tuple(words[start : start + length])):
                    hits.update(range(start, start + length))
                    matched_ids |= ids
        results.append(
            (
                doc_id,
                len(words),
                sorted(hits),
                len(hits),
                sorted(matched_ids),
                0 < len(hits) >= len(words) / 20,
            )
        )
    return sort_rows(results)


def benchmark(spark, items):
    return frame(spark, "item_id BIGINT, text STRING", items)


@pytest.mark.parametrize("alphabet", [2, 3, 30])
def test_suffixes_are_sorted_up_to_separator(alphabet):
    rng = np.random.default_rng(alphabet)
    words = np.append(
        np.where(rng.random(600) < 0.02, 0, rng.integers(1, alphabet, 600)), 0
    )
    suffixes = [words[start:].tolist() for start in SuffixArray(words).order]
    truncated = [suffix[: suffix.index(0)] for suffix in suffixes]
    assert truncated == sorted(truncated) and len(truncated) == np.count_nonzero(words)


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 700], ids=["one block", "several blocks"]
)
def test_contamination_matches_brute_force(spark, block_bytes):
    rng = random.Random(4)
    items = [(n, random_text(n, rng.randint(10, 40), 30)) for n in range(12)]
    items += [
        (100, items[0][1]),
        (3, items[3][1]),
        (20, "Été, SECOND!"),
        (21, ""),
        (22, None),
        (None, "no ID"),
    ]
    items += [(23, "a " * 20)]
    rows = [
        *edge_case_rows(),
        (800, "A " * 30),
        (801, "Été second"),
        (802, "été second"),
    ]
    for doc_id in range(80):
        excerpt = (
            rng.choice(items[:12])[1]
            .upper()
            .split()[rng.randint(0, 6) :][: rng.randint(9, 30)]
        )
        rows.append(
            (
                doc_id,
                f"{random_text(500 + doc_id, rng.choice([3, 50, 600]), 30)} {'-'.join(excerpt)}. end",
            )
        )
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), block_bytes=block_bytes
    )
    expected = reference_contamination(rows, items)
    assert collect_sorted(result_df, *COLUMNS) == expected
    assert {
        (bool(n_hit), contaminated) for _, _, _, n_hit, _, contaminated in expected
    } == {(False, False), (True, False), (True, True)}


def test_reports_longest_match_offset_and_drops_contaminated_document(spark):
    item_words = random_text(7, 30).split()
    rows = [
        (1, " ".join(["zz", "zz", *item_words[5:25]])),
        (2, " ".join(item_words[5:10])),
        (3, None),
    ]
    corpus_df = documents(spark, rows)
    benchmark_df = benchmark(spark, [(9, " ".join(item_words))])
    matches = collect_sorted(longest_matches(corpus_df, benchmark_df))
    assert matches == [("9", start, 25 - start, 1, start - 3) for start in range(5, 25)]
    assert collect_sorted(
        find_contamination(corpus_df, benchmark_df), "doc_id", "longest_match"
    ) == [(1, 20), (2, 0), (3, 0)]
    assert collect_sorted(
        drop_contaminated(corpus_df, benchmark_df), "doc_id", "n_words"
    ) == [(2, "extra"), (3, "extra")]


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, "a b")])
    ).isEmpty()
    result_df = find_contamination(
        documents(spark, edge_case_rows()), benchmark(spark, [])
    )
    assert collect_sorted(result_df, *COLUMNS) == reference_contamination(
        edge_case_rows(), []
    )


def test_longest_matches_equal_brute_force_and_have_correct_offsets(spark):
    rows = [
        (doc_id, random_text(doc_id % 15, 5 + 3 * doc_id, 3)) for doc_id in range(20)
    ]
    items = [
        (
            n,
            f"{random_text(100 + n, 8, 4)} {random_text(n, 40, 3)} {random_text(n + 1, 20, 3)}",
        )
        for n in range(5)
    ]
    texts = {doc_id: f" {text} " for doc_id, text in rows}
    expected = []
    for item_id, text in items:
        words = text.split()
        for start in range(len(words)):
            ngrams = (
                " ".join(["", *words[start:end], ""])
                for end in range(start + 1, len(words) + 1)
            )
            if length := sum(
                any(ngram in text for text in texts.values()) for ngram in ngrams
            ):
                expected.append((str(item_id), start, length))
    actual = collect_sorted(
        longest_matches(
            documents(spark, rows), benchmark(spark, items), block_bytes=500
        )
    )
    assert [row[:3] for row in actual] == expected
    for item_id, start, length, doc_id, doc_offset in actual:
        assert (
            texts[doc_id].split()[doc_offset:][:length]
            == items[int(item_id)][1].split()[start:][:length]
        )


def test_search_count_scales_linearly_with_match_length():
    def count_searches(length):
        words = np.append(np.random.default_rng(0).integers(1, 500, length), 0)
        return sum(
            len(matches.starts) for matches in SuffixArray(words).search(words, 13)
        )

    assert 1.9 < count_searches(4_000) / count_searches(2_000) < 2.1
