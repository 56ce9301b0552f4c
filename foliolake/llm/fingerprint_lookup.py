"""Fuzzy matching of a corpus against reference fingerprints, so the reference texts do not need to be retained.

Both sides are deduplicated, then each corpus partition is cogrouped with each block of reference fingerprints, both
of bounded size. Two fingerprints can only be similar if their signatures share an n-gram, so a task compares only
those candidate pairs and emits each document's best match and a match count. A large cluster of near-duplicates is
therefore spread across all partitions, and its pairs are never materialized as rows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from foliolake.llm.fingerprints import MIN_COMMON_SUBSTRING
from foliolake.llm.storage import StepScratch
from foliolake.operators.joins import skew_join

REFERENCES_PER_BLOCK = 2_000

_FINGERPRINTS_PER_PARTITION = 10_000
_PAIRS_PER_BATCH = 10_000


class _Signature(NamedTuple):
    """A single signature parsed from the fingerprint at index ``row``."""

    row: int
    is_first: bool
    size: int
    letters: bytes


def match_reference_fingerprints(
    documents: DataFrame,
    references: DataFrame,
    min_similarity: float = 0.75,
    min_common_substring: int = MIN_COMMON_SUBSTRING,
    known_per_block: int = REFERENCES_PER_BLOCK,
) -> DataFrame:
    """Match each document (``doc_id``, ``fingerprint``) to its most similar reference (``item_id``, ``fingerprint``).

    Returns ``doc_id``, the best match's ``item_id`` and ``likeness`` score, and ``n_matches``, the number of
    reference rows scoring at least ``min_similarity``. Ties go to the smallest ID, nulls last. Unmatched documents,
    including those with a null fingerprint, get null, null and 0. Empty texts match each other. Duplicate documents
    each get a row, and duplicate references are each counted. The corpus fingerprints are shuffled once per
    reference block.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"The least likeness must be above 0 and at most 1, not {min_similarity}"
        )
    scratch = StepScratch(documents.sparkSession)
    fingerprint_col = col("fingerprint")
    docs_df = scratch.table(documents.select("doc_id", fingerprint_col))
    grouped_refs = references.filter(fingerprint_col.isNotNull()).groupBy(
        fingerprint_col.alias("known")
    )
    unique_refs_df = scratch.table(
        grouped_refs.agg(F.min("item_id").alias("item_id"), count("*").alias("n_items"))
    )
    bucket_counts = {
        "part": max(1, math.ceil(docs_df.count() / _FINGERPRINTS_PER_PARTITION)),
        "block": max(1, math.ceil(unique_refs_df.count() / known_per_block)),
    }

    def bucket_and_replicate(
        df: DataFrame, key: str, bucket_col: str, replica_col: str
    ):
        bucket_exprs = {
            bucket_col: f"pmod(hash({key}), {bucket_counts[bucket_col]})",
            replica_col: f"explode(sequence(0, {bucket_counts[replica_col] - 1}))",
        }
        return df.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in bucket_exprs.items())
        ).groupBy(*bucket_counts)

    def match_partition(partition: pa.Table, block: pa.Table) -> pa.Table:
        return _find_best_matches(
            partition["fingerprint"],
            block.sort_by("item_id"),
            min_similarity,
            min_common_substring,
        )

    grouped_docs = bucket_and_replicate(
        docs_df.filter(fingerprint_col.isNotNull()).select(fingerprint_col).distinct(),
        "fingerprint",
        "part",
        "block",
    )
    schema = f"fingerprint string, item_id {dict(unique_refs_df.dtypes)['item_id']}, likeness double, n_matches long"
    sort_key = struct(-col("likeness"), col("item_id").isNull(), "item_id", "likeness")
    best_matches_df = (
        grouped_docs.cogroup(
            bucket_and_replicate(unique_refs_df, "known", "block", "part")
        )
        .applyInArrow(match_partition, schema)
        .groupBy(fingerprint_col)
        .agg(F.min(sort_key).alias("closest"), F.sum("n_matches").alias("n_matches"))
    )
    joined_df = skew_join(docs_df, best_matches_df, ["fingerprint"], "left").fillna(
        0, "n_matches"
    )
    result_df = StepScratch(docs_df.sparkSession).table(
        joined_df.select("doc_id", "closest.item_id", "closest.likeness", "n_matches")
    )
    scratch.clear()
    return result_df


def edit_distances(
    patterns: Sequence[bytes], texts: Sequence[bytes], pairs: np.ndarray
) -> np.ndarray:
    """Compute the edit distance for each column of ``(pattern, text)`` indices in ``pairs``.

    Uses Myers's bit-parallel algorithm (1999).
    """
    (used_patterns, pattern_idx), (used_texts, text_idx) = (
        np.unique(side, return_inverse=True) for side in pairs
    )
    patterns, texts = [patterns[i] for i in used_patterns], [
        texts[i] for i in used_texts
    ]
    # Use one bit per pattern character, falling back to Python integers if a machine word is too short.
    mask_dtype = np.uint64 if max(map(len, patterns)) <= 64 else object
    char_masks = np.zeros((len(patterns), 128), mask_dtype)
    for position, chars in enumerate(_to_char_matrix(patterns)):
        char_masks[np.arange(len(patterns)), chars] |= 1 << position
    last_bit = np.array([1 << len(pattern) >> 1 for pattern in patterns], mask_dtype)[
        pattern_idx
    ]
    distances = np.array(list(map(len, patterns)))[pattern_idx]
    text_lengths = np.array(list(map(len, texts)))[text_idx]
    vertical_neg = np.zeros(len(pattern_idx), mask_dtype)
    vertical_pos = ~vertical_neg
    for position, chars in enumerate(_to_char_matrix(texts)):
        match_mask = char_masks[pattern_idx, chars[text_idx]]
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distances += (position < text_lengths) * (
            (horizontal_pos & last_bit != 0).astype(np.int64)
            - (horizontal_neg & last_bit != 0)
        )
        horizontal_pos = horizontal_pos << 1 | 1
        horizontal_neg = horizontal_neg << 1
        vertical_pos = horizontal_neg | ~(diagonal_zero | horizontal_pos)
        vertical_neg = horizontal_pos & diagonal_zero
    return distances


def _find_best_matches(
    fingerprints: pa.ChunkedArray,
    block: pa.Table,
    min_similarity: float,
    min_common_substring: int,
) -> pa.Table:
    """Return each fingerprint's best match and match count per batch of pairs. ``block`` must be sorted by ID."""
    signatures = _parse_signatures(block["known"]), _parse_signatures(fingerprints)
    signature_bytes = [[signature.letters for signature in side] for side in signatures]
    lengths = [np.array(list(map(len, side))) for side in signature_bytes]
    source_rows = [
        np.array([signature.row for signature in side]) for side in signatures
    ]
    empty = np.zeros(0, np.int64)
    batch_results = [(empty, empty, np.zeros(0), empty)]
    for pairs in _generate_candidate_pairs(
        *signatures, min_similarity, min_common_substring
    ):
        max_lengths = np.maximum(lengths[0][pairs[0]], lengths[1][pairs[1]]).clip(1)
        similarity = 1 - edit_distances(*signature_bytes, pairs) / max_lengths
        ref_rows = source_rows[0][pairs[0]]
        query_rows = source_rows[1][pairs[1]]
        order = np.lexsort((ref_rows, -similarity, query_rows))
        order = order[similarity[order] >= min_similarity]
        group_starts = np.unique(query_rows[order], return_index=True)[1]
        best = order[group_starts]
        n_matches = np.add.reduceat(
            block["n_items"].to_numpy()[ref_rows[order]], group_starts
        )
        batch_results.append(
            (query_rows[best], ref_rows[best], similarity[best], n_matches)
        )
    query_rows, ref_rows, similarity, n_matches = map(
        np.concatenate, zip(*batch_results)
    )
    columns = [
        fingerprints.take(query_rows),
        block["item_id"].take(ref_rows),
        similarity,
        n_matches,
    ]
    return pa.table(columns, ["fingerprint", "item_id", "likeness", "n_matches"])


def _generate_candidate_pairs(
    references: Sequence[_Signature],
    queries: Sequence[_Signature],
    min_similarity: float,
    min_common_substring: int,
) -> Iterator[np.ndarray]:
    """Yield batches of index pairs for signatures that share an n-gram at their smallest common block size.

    A signature shorter than ``min_common_substring`` must be a substring of the other. The inverted indexes store
    sets of reference signatures as bitsets.
    """
    ngram_index = defaultdict(int)
    longest_ngram_index = defaultdict(int)
    for i, signature in enumerate(references):
        longest_ngrams, shorter_ngrams = _signature_ngrams(
            signature, min_similarity, min_common_substring
        )
        for index, ngrams in (
            (ngram_index, longest_ngrams + shorter_ngrams),
            (longest_ngram_index, longest_ngrams),
        ):
            for ngram in ngrams:
                index[ngram] |= 1 << i
    first_signature_mask = sum(
        signature.is_first << i for i, signature in enumerate(references)
    )
    batch, n_pairs = [], 0
    for i, signature in enumerate(queries):
        candidate_mask = 0
        for index, ngrams in zip(
            (ngram_index, longest_ngram_index),
            _signature_ngrams(signature, min_similarity, min_common_substring),
        ):
            for ngram in index.keys() & ngrams:
                candidate_mask |= index[ngram]
        if candidate_mask := (
            candidate_mask
            if signature.is_first
            else candidate_mask & first_signature_mask
        ):
            packed = np.frombuffer(
                candidate_mask.to_bytes(len(references) // 8 + 1, "little"), np.uint8
            )
            candidates = np.flatnonzero(np.unpackbits(packed, bitorder="little"))
            batch.append(np.stack([candidates, np.full(len(candidates), i)]))
            n_pairs += len(candidates)
        if n_pairs >= _PAIRS_PER_BATCH or (batch and i == len(queries) - 1):
            yield np.concatenate(batch, axis=1)
            batch, n_pairs = [], 0


def _signature_ngrams(
    signature: _Signature, min_similarity: float, min_common_substring: int
) -> tuple[list, list]:
    """Return the longest n-grams, and the shorter ones that could equal an entire signature that is similar enough."""
    block_size = signature.size
    chars = signature.letters
    max_length = min(len(chars), min_common_substring)

    def extract_ngrams(*lengths: int) -> list[tuple[int, bytes]]:
        return [
            (block_size, chars[start : start + length])
            for length in lengths
            for start in range(len(chars) - length + 1)
        ]

    return extract_ngrams(max_length), extract_ngrams(
        *range(max(1, int(min_similarity * len(chars))), max_length)
    )


def _parse_signatures(fingerprints: pa.ChunkedArray) -> list[_Signature]:
    return [
        _Signature(row, signature_idx == 0, int(block_size) << signature_idx, chars)
        for row, (block_size, *signatures) in enumerate(
            fingerprint.encode().split(b":") for fingerprint in fingerprints.to_pylist()
        )
        for signature_idx, chars in enumerate(signatures)
    ]


def _to_char_matrix(signatures: Sequence[bytes]) -> np.ndarray:
    """Return a zero-padded matrix of character codes with one row per position and one column per signature."""
    return np.array(signatures, "S").view(np.uint8).reshape(len(signatures), -1).T
