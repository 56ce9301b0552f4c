"""Frequent prefix counting with multikey three-way quicksort (Bentley and Sedgewick, 1997).

A partition holds pointers to keys that share a prefix up to some depth. It is split on a pivot symbol at that depth
into less-than, equal and greater-than parts, and only the equal part advances to the next symbol. The total weight
of that part is the count of its prefix. Partitions too small to hold a frequent prefix are pruned, so most keys are
never fully sorted. Each iteration processes all active partitions at once with vectorised array operations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Padding for keys shorter than the maximum depth. Never part of a prefix.
END_SYMBOL = 0


class Prefixes(NamedTuple):
    """Prefix ``i`` is the first ``length[i]`` symbols of key ``pointer[i]`` and has total weight ``count[i]``."""

    pointer: np.ndarray
    length: np.ndarray
    count: np.ndarray


def find_frequent_prefixes(
    keys: np.ndarray, weights: np.ndarray, min_count: int
) -> Prefixes:
    """Return the distinct prefixes with a total weight of at least ``min_count``. Each column of ``keys`` is a key."""
    max_depth, n_keys = keys.shape
    symbols = np.ascontiguousarray(keys).reshape(-1)
    rng = np.random.default_rng(0)
    results = [np.zeros((3, 0), np.int64)]
    # Active partitions are stored contiguously in `pointers`.
    pointers = np.arange(n_keys)
    sizes = np.array([n_keys])
    depths = np.array([0])
    while len(pointers):
        starts = np.cumsum(sizes) - sizes
        current = symbols[pointers + np.repeat(depths * n_keys, sizes)]
        pivots = np.sort(
            current[starts + rng.integers(sizes, size=(3, len(sizes)))], axis=0
        )[1]
        key_pivots = np.repeat(pivots, sizes)
        next_partitions = []
        for mask, is_equal in (
            (current < key_pivots, False),
            (current == key_pivots, True),
            (current > key_pivots, False),
        ):
            part = pointers[np.flatnonzero(mask)]
            part_sizes = np.add.reduceat(mask, starts, dtype=np.int64)
            ends = np.cumsum(part_sizes)
            counts = np.diff(np.append(0, np.cumsum(weights[part]))[ends], prepend=0)
            is_active = (counts >= min_count) & (part_sizes > 0)
            if is_equal:
                is_active &= pivots != END_SYMBOL
                results.append(
                    np.stack(
                        [
                            part[ends[is_active] - 1],
                            depths[is_active] + 1,
                            counts[is_active],
                        ]
                    )
                )
                is_active &= depths + 1 < max_depth
            next_partitions.append(
                (
                    part[np.repeat(is_active, part_sizes)],
                    part_sizes[is_active],
                    depths[is_active] + is_equal,
                )
            )
        pointers, sizes, depths = map(np.concatenate, zip(*next_partitions))
    return Prefixes(*np.concatenate(results, axis=1))
