"""Document fingerprinting with context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash over the last seven bytes triggers a chunk boundary once every *block size* bytes on average, and each
chunk is hashed to one signature character. Boundaries depend only on local context, so an edit changes only the
characters of the chunks it touches, and the edit distance between two signatures tracks the edit distance between
the texts.

The fingerprint format is ``BLOCK_SIZE:SIGNATURE:SIGNATURE:SIGNATURE``. The block size is the smallest power of two
that keeps the whole text within the chunk limit, so signatures are never truncated. The second and third signatures
use two and four times that block size, so that texts of different lengths can be compared.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    contains,
    exists,
    get,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    sequence,
    split,
    substring,
    substring_index,
    transform,
    when,
)

from foliolake.llm.arrays import (
    to_binary_array,
    from_binary_array,
    slice_texts_by_bytes,
)
from foliolake.llm.columns import let

MAX_CHUNKS = 64
# Signatures of unrelated texts share a few characters by chance, but rarely a substring this long.
MIN_COMMON_SUBSTRING = 4

_BASE64_ALPHABET = np.frombuffer(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/").encode(),
    np.uint8,
)
_N_SIGNATURES = 3
_ROLLING_WINDOW_BYTES = 7
_N_LEVELS = 34
_SLICE_BYTES = 1 << 18
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def with_fingerprints(documents: DataFrame, max_chunks: int = MAX_CHUNKS) -> DataFrame:
    """Add a ``fingerprint`` column. Requires no shuffle and preserves duplicate rows."""
    return documents.withColumn("fingerprint", fingerprint(col("text"), max_chunks))


def fingerprint(text: Column, max_chunks: int = MAX_CHUNKS) -> Column:
    """Compute the fingerprint of the text's UTF-8 bytes, with at most ``max_chunks`` characters per signature.

    The result depends only on the text. Null or empty text yields ``1:::``.
    """
    if max_chunks < 1:
        raise ValueError(
            f"A signature needs room for at least one piece, not {max_chunks}"
        )

    def hash_texts(texts: pa.Array) -> pa.Array:
        slices = slice_texts_by_bytes(texts, _SLICE_BYTES)
        return pa.concat_arrays(
            [fingerprint_texts(texts[rows], max_chunks) for rows in slices]
        )

    return arrow_udf(hash_texts, "string")(coalesce(text, lit("")))


def likeness(
    left: Column, right: Column, min_common_substring: int = MIN_COMMON_SUBSTRING
) -> Column:
    """Compute the similarity of two fingerprints from 0 to 1, or null if either is null.

    The score is 1 minus the normalized edit distance between their signatures at the smallest common block size.
    Identical fingerprints score 1, including those of empty texts. Other pairs score 0 if they have no common block
    size, or if the signatures share no substring of ``min_common_substring`` characters. A signature shorter than
    that must be fully contained in the other.
    """

    def compare_signatures(signatures: Column) -> Column:
        first, second = signatures[0], signatures[1]
        ngram_length = least(length(first), length(second), lit(min_common_substring))
        starts = sequence(lit(1), length(first) - ngram_length + 1)
        has_common_substring = exists(
            starts,
            lambda start: contains(second, substring(first, start, ngram_length)),
        )
        distance = levenshtein(first, second) / greatest(length(first), length(second))
        return when(
            (length(first) > 0) & (length(second) > 0) & has_common_substring,
            1 - distance,
        ).otherwise(0.0)

    def score_pair(pair: Column) -> Column:
        common_block_size = greatest(block_size(pair[0]), block_size(pair[1]))
        signatures = transform(pair, lambda fp: signature_at(fp, common_block_size))
        return when(pair[0] == pair[1], 1.0).when(
            pair[0] != pair[1], let(signatures, compare_signatures)
        )

    return let(array(left, right), score_pair)


def block_size(fingerprint: Column) -> Column:
    """Return the block size, the target mean chunk length in bytes for the fingerprint's first signature."""
    return substring_index(fingerprint, ":", 1).cast("long")


def signature_at(fingerprint: Column, size: Column) -> Column:
    """Return the fingerprint's signature at the given block size, or null if it has none."""
    signature_idx = bit_count(size - 1) - bit_count(block_size(fingerprint) - 1)
    return when(signature_idx >= 0, get(split(fingerprint, ":"), signature_idx + 1))


def fingerprint_texts(texts: pa.Array, max_chunks: int = MAX_CHUNKS) -> pa.Array:
    """Compute fingerprints for an array of non-null texts."""
    data, offsets = from_binary_array(texts, np.uint8)
    hashes = np.empty(len(data), np.uint64)
    levels = np.empty(len(data), np.uint8)
    # Process in slices to keep temporary arrays small regardless of text length.
    for start in range(0, len(data), _SLICE_BYTES):
        byte_slice = slice(start, start + _SLICE_BYTES)
        hashes[byte_slice] = _rolling_hashes(data, offsets, byte_slice)
        levels[byte_slice] = (
            32 - np.frexp((hashes[byte_slice] >> np.uint64(32)).astype(np.uint32))[1]
        )
    # A byte ends a chunk at block size 2**k if its level is at least k. The last byte of a text always ends a chunk.
    lengths = np.diff(offsets)
    levels[offsets[1:][lengths > 0] - 1] = _N_LEVELS + _N_SIGNATURES

    base_levels = _lowest_levels(levels, offsets, max_chunks)
    boundaries = np.flatnonzero(levels >= np.repeat(base_levels, lengths))
    relative_levels = (
        levels[boundaries]
        - base_levels[np.searchsorted(offsets, boundaries, side="right") - 1]
    )
    prefix_sums = np.cumsum(hashes, out=hashes)
    fields = [pa.array(1 << base_levels.astype(np.int64)).cast(pa.string())]
    for signature_idx in range(_N_SIGNATURES):
        chunk_ends = boundaries[relative_levels >= signature_idx]
        chunk_hashes = _mix_hash_bits(
            np.diff(prefix_sums[chunk_ends], prepend=np.uint64(0))
        )
        chars = _BASE64_ALPHABET[chunk_hashes >> np.uint64(58)]
        fields.append(
            to_binary_array(chars, np.searchsorted(chunk_ends, offsets)).view(
                pa.string()
            )
        )
    return pc.binary_join_element_wise(*fields, ":")


def _rolling_hashes(
    data: np.ndarray, offsets: np.ndarray, byte_slice: slice
) -> np.ndarray:
    """Hash the window ending at each byte of the slice. Windows never extend into the previous text."""
    prefix = data[max(0, byte_slice.start - _ROLLING_WINDOW_BYTES) : byte_slice.start]
    padded = np.concatenate(
        [
            np.zeros(_ROLLING_WINDOW_BYTES - len(prefix), np.uint8),
            prefix,
            data[byte_slice],
        ]
    )
    # Read as an integer, the window is a polynomial in its bytes: each step shifts one byte out and one in.
    windows = np.ndarray(
        len(padded) - _ROLLING_WINDOW_BYTES, "<u8", padded, strides=1
    ) >> np.uint64(8)
    for position_in_text in range(_ROLLING_WINDOW_BYTES - 1):
        positions = offsets[:-1] + position_in_text - byte_slice.start
        bits_to_clear = np.uint64(8 * (_ROLLING_WINDOW_BYTES - 1 - position_in_text))
        positions = positions[(positions >= 0) & (positions < len(windows))]
        windows[positions] = windows[positions] >> bits_to_clear << bits_to_clear
    return _mix_hash_bits(windows)


def _lowest_levels(
    levels: np.ndarray, offsets: np.ndarray, max_chunks: int
) -> np.ndarray:
    """Binary-search for the lowest level that splits each text into at most ``max_chunks`` chunks."""
    lengths = np.diff(offsets)
    low = np.zeros(len(lengths), np.uint8)
    high = np.full(len(lengths), _N_LEVELS, np.uint8)
    while (low < high).any():
        mid = (low + high) // 2
        boundaries = np.flatnonzero(levels >= np.repeat(mid, lengths))
        within_limit = np.diff(np.searchsorted(boundaries, offsets)) <= max_chunks
        low = np.where(within_limit, low, mid + 1)
        high = np.where(within_limit, mid, high)
    return low


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    values = (values + _GOLDEN) * _MIX_1
    values ^= values >> np.uint64(31)
    values *= _MIX_2
    return values
