"""Test piecewise hashes against a byte-by-byte reference, and how edits affect their similarity."""

import random
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from foliolake.llm.fingerprint_lookup import (
    edit_distances,
    match_reference_fingerprints,
)
from foliolake.llm.fingerprints import (
    fingerprint,
    fingerprint_texts,
    likeness,
    with_fingerprints,
)
from foliolake.llm.queries import fingerprint_matches, read
from tests.builders import frame, collect_sorted
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    with_colliding_columns,
)

BASE64_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"


def mixed(value):
    value = (value + 0x9E3779B97F4A7C15) * 0xBF58476D1CE4E5B9 % 2**64
    return (value ^ value >> 31) * 0x94D049BB133111EB % 2**64


def reference_fingerprint(text, max_pieces=64):
    hashes, window = [], 0
    for byte in (text or "").encode():
        window = window >> 8 | byte << 48
        hashes.append(mixed(window))

    def compute_signature(block_size):
        signature, piece_hash = "", 0
        for position, value in enumerate(hashes, 1):
            piece_hash += value
            if value < 2**64 // block_size or position == len(hashes):
                signature = signature + BASE64_ALPHABET[mixed(piece_hash) >> 58]
                piece_hash = 0
        return signature

    block_size = next(
        2**level
        for level in range(33)
        if len(compute_signature(2**level)) <= max_pieces
    )
    return ":".join(
        [
            str(block_size),
            compute_signature(block_size),
            compute_signature(2 * block_size),
            compute_signature(4 * block_size),
        ]
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def reference_similarity(left, right):
    by_size = [
        {int(fp.split(":")[0]) << n: fp.split(":")[1 + n] for n in range(3)}
        for fp in (left, right)
    ]
    if left == right or not (common_sizes := by_size[0].keys() & by_size[1].keys()):
        return float(left == right)
    left_sig, right_sig = (signatures[min(common_sizes)] for signatures in by_size)
    ngram_size = min(len(left_sig), len(right_sig), 4)
    if not ngram_size or not any(
        left_sig[start : start + ngram_size] in right_sig
        for start in range(len(left_sig) - ngram_size + 1)
    ):
        return 0.0
    return 1 - edit_distance(left_sig, right_sig) / max(len(left_sig), len(right_sig))


def fingerprint_rows(rows):
    """Convert (id, text) rows to (id, fingerprint) rows."""
    texts = pa.array([text or "" for _, text in rows])
    return [
        (row_id, value)
        for (row_id, _), value in zip(rows, fingerprint_texts(texts).to_pylist())
    ]


def reference_matches(rows, reference_rows, min_similarity):
    results = []
    for doc_id, doc_fp in rows:
        scored = [
            (item_id, reference_similarity(doc_fp, item_fp))
            for item_id, item_fp in reference_rows
            if doc_fp and item_fp
        ]
        matches = [match for match in scored if match[1] >= min_similarity]
        best_match = min(
            matches,
            key=lambda match: (-match[1], match[0] is None, match[0]),
            default=(None, None),
        )
        results.append((doc_id, *best_match, len(matches)))
    return sort_rows(results)


def collect_matches(spark, rows, reference_rows, min_similarity):
    corpus_df = with_colliding_columns(
        frame(spark, "doc_id BIGINT, fingerprint STRING", rows)
    ).withColumn("known", lit(0))
    reference_df = frame(
        spark, "item_id BIGINT, fingerprint STRING", reference_rows
    ).withColumn("known", lit(0))
    return collect_sorted(
        match_reference_fingerprints(
            corpus_df, reference_df, min_similarity, known_per_block=6
        )
    )


def collect_similarities(spark, pairs):
    pairs_df = frame(
        spark, "n INT, a STRING, b STRING", [(n, *pair) for n, pair in enumerate(pairs)]
    )
    similarity = likeness(fingerprint(col("a")), fingerprint(col("b")))
    return [
        value
        for _, value in collect_sorted(pairs_df.select("n", similarity.alias("alike")))
    ]


@pytest.mark.parametrize("max_pieces", [1, 8, 64])
def test_fingerprints_match_byte_by_byte_reference(max_pieces):
    texts = [
        "",
        "a",
        "",
        "ab",
        "abcde",
        "\0\0\0",
        "a" * 500,
        "ab" * 400,
        "Été 語 😀",
        "",
    ]
    texts += [random_text(n, n * n) for n in range(1, 25)]
    expected = [reference_fingerprint(text, max_pieces) for text in texts]
    assert fingerprint_texts(pa.array(texts), max_pieces).to_pylist() == expected


def test_fingerprint_covers_full_text_and_is_independent_of_batch():
    long_text = random_text(1, 120_000)
    single = fingerprint_texts(pa.array([long_text]))[0]
    batch = fingerprint_texts(
        pa.array(
            [
                random_text(2, 777),
                long_text,
                long_text[:-1] + "changed",
                "changed" + long_text[1:],
            ]
        )
    )
    assert batch[1] == single and single not in list(batch[2:])


def test_with_fingerprints_handles_edge_cases_and_preserves_columns(spark):
    hashed_df = with_fingerprints(
        documents(spark, edge_case_rows()).withColumn("fingerprint", lit(0))
    )
    expected = sort_rows(
        (doc_id, reference_fingerprint(text), "extra")
        for doc_id, text in edge_case_rows()
    )
    assert collect_sorted(hashed_df, "doc_id", "fingerprint", "score") == expected
    assert (901, "1:::", "extra") in expected
    assert with_fingerprints(documents(spark, [])).isEmpty()


def test_similarity_matches_edit_distance_reference(spark):
    text, rng = random_text(3, 900), random.Random(3)
    texts = [
        None,
        "",
        "a",
        "ab",
        "abc d",
        text,
        random_text(4, 900),
        *(text[: rng.randrange(5000)] for _ in range(8)),
    ]
    pairs = [(left, right) for left in texts for right in texts]
    fingerprints = {sample: reference_fingerprint(sample) for sample in texts}
    expected = [
        reference_similarity(fingerprints[left], fingerprints[right])
        for left, right in pairs
    ]
    assert collect_similarities(spark, pairs) == pytest.approx(expected)
    assert sum(0 < value < 1 for value in expected) > 40
    assert spark.range(1).select(likeness(lit("1:::"), lit(None))).first()[0] is None


def test_similarity_decreases_with_edit_size(spark):
    def make_variants(text, other):
        middle = len(text) // 2
        return [
            text,
            text[:middle] + " a few new words " + text[middle:],
            text[:middle] + other[:middle],
            other,
        ]

    texts = [
        (random_text(n, 200 + 90 * n), random_text(100 + n, 200 + 90 * n))
        for n in range(30)
    ]
    scores = collect_similarities(
        spark,
        [
            (text, edited)
            for text, other in texts
            for edited in make_variants(text, other)
        ],
    )
    identical, small_edit, half_replaced, unrelated = (
        scores[variant::4] for variant in range(4)
    )
    assert set(identical) == {1} and min(small_edit) > 0.85 and set(unrelated) == {0}
    assert 0.2 < min(half_replaced) and max(half_replaced) < 0.75


@pytest.mark.parametrize("longest", [5, 64, 90])
def test_bit_parallel_edit_distances_match_dynamic_programming(longest):
    rng = random.Random(longest)
    words = [
        bytes(rng.choices(b"abc", k=length))
        for length in [longest, *rng.choices(range(1, longest), k=12)]
    ]
    pairs = np.indices((len(words), len(words))).reshape(2, -1)
    assert list(edit_distances(words, words, pairs)) == [
        edit_distance(words[a], words[b]) for a, b in pairs.T
    ]


@pytest.mark.parametrize("min_likeness", [0.2, 0.75])
def test_lookup_matches_brute_force(spark, min_likeness):
    text, rng = random_text(5, 900), random.Random(5)
    texts = [text[: rng.randrange(5000)] for _ in range(24)] + [
        "abcdefg"[start:] for start in range(8)
    ]
    rows = fingerprint_rows([*enumerate(texts), *edge_case_rows()]) + [(999, None)]
    reference_rows = rows[::3] + [
        (None, rows[0][1]),
        (77, rows[0][1]),
        (None, rows[1][1]),
        (78, None),
    ]
    expected = reference_matches(rows, reference_rows, min_likeness)
    assert collect_matches(spark, rows, reference_rows, min_likeness) == expected
    assert sum(0 < (similarity or 0) < 1 for _, _, similarity, _ in expected) > 8


@pytest.mark.parametrize("rows, known", [([], [(1, "1:::")]), ([(1, "1:::")], [])])
def test_lookup_finds_no_matches_when_either_input_is_empty(spark, rows, known):
    assert collect_matches(spark, rows, known, 0.75) == [(1, None, None, 0)] * len(rows)


def test_sample_corpus_is_matched_against_every_hundredth_document(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    rows = fingerprint_rows(
        collect_sorted(read(spark, data_dir, "documents"), "doc_id", "text")
    )
    reference_rows = [row for row in rows if row[0] % 100 == 0]
    assert collect_sorted(fingerprint_matches(spark, data_dir)) == reference_matches(
        rows, reference_rows, 0.75
    )
