"""Shingle sets and signatures for a partition-based set similarity join (Deng, Li, Wen and Feng, 2015).

Shingles are hash-partitioned into segments. By the pigeonhole principle, if two sets differ in at most ``d``
shingles, at least one of any ``d + 1`` *units* must match. A segment counts as one unit when compared exactly, and
as two when up to one shingle may be deleted on either side. The segment count depends on the pair's size *band*:
band ``b`` covers pairs whose smaller set has at least ``2 ** b`` and fewer than ``2 ** (b + 1)`` shingles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from foliolake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    offsets_to_row_indices,
    concat_ranges,
    split_words,
)

PARITY_SKETCH_WORDS = 16
# Sentinel segment number for the band-wide signature, the fallback for sets with too few units.
WHOLE_BAND = -1

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShingleSets(NamedTuple):
    """A batch of shingle sets. Set ``i`` is ``hashes[bounds[i]:bounds[i + 1]]``, sorted in ascending order."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def parities(self) -> np.ndarray:
        """Return each set's size parities over 1024 hash buckets. Hamming distance is a lower bound on set distance."""
        return self._parity_words(np.full(len(self.sizes), 64 * PARITY_SKETCH_WORDS))

    def sketches(self) -> pa.Array:
        """Return one binary parity sketch per set, with 4 to 8 bits per shingle, for :func:`distance_lower_bounds`."""
        n_bits = 8 << _size_band(np.maximum(self.sizes, 8 * PARITY_SKETCH_WORDS))
        return to_binary_array(
            self._parity_words(n_bits), lengths_to_offsets(n_bits // 64)
        )

    def _parity_words(self, n_bits: np.ndarray) -> np.ndarray:
        bit_offsets = lengths_to_offsets(n_bits)
        set_indices = offsets_to_row_indices(self.bounds)
        parity_bits = np.zeros(bit_offsets[-1], np.uint8)
        np.bitwise_xor.at(
            parity_bits,
            bit_offsets[set_indices]
            + (self.hashes.view(np.int64) & (n_bits[set_indices] - 1)),
            1,
        )
        return np.packbits(parity_bits).view(np.int64)


class BandMemberships(NamedTuple):
    """One entry per set (``row``) and ``band`` in which it can match, with the maximum distance to such a match."""

    row: np.ndarray
    band: np.ndarray
    max_distance: np.ndarray


class Segments(NamedTuple):
    """Non-empty segments and their band memberships. Segment ``i`` holds ``hashes[bounds[i]:bounds[i + 1]]``."""

    membership: np.ndarray
    number: np.ndarray
    signature: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts match if their ``shingle_words``-word shingle sets have a Jaccard index of at least ``percent``."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 1 to 100 percent"
            )

    def links(self, pairs: Iterable[tuple[bytes, bytes]]) -> Iterator[bool]:
        """Verify each pair exactly on unhashed words. Consecutive pairs with the same left text reuse its shingles."""
        for left, group in groupby(pairs, itemgetter(0)):
            a = self._shingles(left)
            for _, right in group:
                b = self._shingles(right)
                overlap = len(a & b)
                yield overlap > 0 and 100 * overlap >= self.percent * (
                    len(a) + len(b) - overlap
                )

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(zip(*(words[shift:] for shift in range(width))))

    def sets(self, texts: pa.Array) -> ShingleSets:
        """Return each text's distinct shingles as 64-bit hashes."""
        vocabulary, codes, offsets = split_words(pc.ascii_lower(texts))
        encoded = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )[codes]
        # Zero-pad each text so that shingles never span texts and a short text forms a single shingle.
        padding = self.shingle_words - 1
        n_words = np.diff(offsets)
        word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
        rolling_hashes = word_hashes[: len(word_hashes) - padding].copy()
        for shift in range(1, self.shingle_words):
            rolling_hashes *= _HASH_MULTIPLIER
            rolling_hashes += word_hashes[shift : shift + len(rolling_hashes)]
        n_shingles = np.maximum(n_words - padding, n_words > 0)
        hashes = rolling_hashes[
            concat_ranges(offsets[:-1] + padding * np.arange(len(texts)), n_shingles)
        ]
        offsets = lengths_to_offsets(n_shingles)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_first = _run_start_mask(hashes, offsets)
        return ShingleSets(hashes[is_first], lengths_to_offsets(is_first)[offsets])

    def memberships(self, sizes: np.ndarray) -> BandMemberships:
        """Assign each non-empty set to its own band and to every lower band that could contain a match."""
        own_band = _size_band(sizes)
        min_band = _size_band(-(-sizes * self.percent // 100))
        n_bands = np.where(sizes > 0, own_band - min_band + 1, 0)
        row = np.repeat(np.arange(len(sizes)), n_bands)
        band = concat_ranges(min_band, n_bands)
        max_match_size = np.where(
            band == own_band[row], sizes[row] * 100 // self.percent, (2 << band) - 1
        )
        return BandMemberships(
            row,
            band,
            (sizes[row] + max_match_size)
            * (100 - self.percent)
            // (100 + self.percent),
        )

    def segments(self, sets: ShingleSets, memberships: BandMemberships) -> Segments:
        """Partition each set into segments, once per band it belongs to."""
        sizes = sets.sizes[memberships.row]
        hashes = sets.hashes[concat_ranges(sets.bounds[memberships.row], sizes)]
        offsets = lengths_to_offsets(sizes)
        # Add 20% headroom over the band's maximum distance so that empty and frequent segments can be skipped.
        n_segments = (12 << memberships.band) * (100 - self.percent) // (
            5 * self.percent
        ) + 32
        segment_ids = (
            (hashes >> 32) * np.repeat(n_segments.astype(np.uint64), sizes)
        ) >> 32
        starts = np.flatnonzero(_run_start_mask(segment_ids, offsets))
        membership_indices = offsets_to_row_indices(offsets)[starts]
        signature = (
            np.add.reduceat(hashes, starts)
            + band_signature(memberships.band)[membership_indices]
        )
        return Segments(
            membership_indices,
            segment_ids[starts].astype(np.int64),
            signature,
            hashes,
            np.append(starts, len(hashes)),
        )


def distance_lower_bounds(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return a lower bound on each pair's symmetric difference size, from their :meth:`ShingleSets.sketches`.

    Sketch lengths are powers of two, so XOR-folding the longer sketch gives its parities at the shorter length.
    """
    sides = [from_binary_array(sketches, np.uint64) for sketches in (left, right)]
    widths = np.minimum(*[np.diff(offsets) for _, offsets in sides])
    starts = lengths_to_offsets(widths)
    xor_words = np.zeros(starts[-1], np.uint64)
    for words, offsets in sides:
        pair_indices = offsets_to_row_indices(offsets)
        np.bitwise_xor.at(
            xor_words,
            starts[pair_indices]
            + (np.arange(len(words)) - offsets[pair_indices]) % widths[pair_indices],
            words,
        )
    return np.diff(lengths_to_offsets(np.bitwise_count(xor_words))[starts])


def band_signature(band: np.ndarray) -> np.ndarray:
    """Return the band's base signature. A segment adds its hashes to this, so deleting a shingle is a subtraction."""
    return (band + 1).astype(np.uint64) * _HASH_MULTIPLIER


def build_index_entries(
    segments: Segments, memberships: BandMemberships
) -> dict[str, np.ndarray]:
    """Build columnar index entries for each segment, its single-deletion variants, and the band-wide signature.

    ``units`` is the number of units the segment provides, and ``spare`` is the set's surplus over what it requires.
    Empty segments are omitted because they would match much of the band.
    """
    sizes = np.diff(segments.bounds)
    n_memberships = len(memberships.row)
    units = np.minimum(sizes, 2)
    spare_units = (
        np.bincount(segments.membership, units, n_memberships).astype(np.int64)
        - memberships.max_distance
    )
    segment_indices = offsets_to_row_indices(segments.bounds)
    is_deletable = sizes[segment_indices] > 1
    segment_indices = segment_indices[is_deletable]
    deletion_signatures = (
        segments.signature[segment_indices] - segments.hashes[is_deletable]
    )
    membership_indices = np.concatenate(
        [
            segments.membership,
            segments.membership[segment_indices],
            np.arange(n_memberships),
        ]
    )
    return {
        "row": memberships.row[membership_indices],
        "signature": np.concatenate(
            [segments.signature, deletion_signatures, band_signature(memberships.band)]
        ).view(np.int64),
        "deleted": np.repeat(
            [False, True, False], [len(sizes), len(segment_indices), n_memberships]
        ),
        "band": memberships.band[membership_indices],
        "segment": np.concatenate(
            [
                segments.number,
                segments.number[segment_indices],
                np.full(n_memberships, WHOLE_BAND),
            ]
        ),
        "units": np.concatenate(
            [units, units[segment_indices], np.ones(n_memberships, np.int64)]
        ),
        "spare": spare_units[membership_indices],
    }


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64) - 1


def _run_start_mask(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the values that start a set or differ from the previous value."""
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    return is_run_start[:-1]
