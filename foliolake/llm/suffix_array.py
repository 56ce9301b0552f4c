"""A suffix array over word ids, with vectorised search for all suffixes of the query texts."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Terminates a text or replaces a word that cannot match. Matches never span a separator.
SEPARATOR_ID = 0


class SuffixMatches(NamedTuple):
    """The query suffixes at ``starts`` share a ``length``-word prefix with the suffixes at ``order[low:high]``."""

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """The suffixes of ``words``, sorted in ``order``, excluding those that start with a separator.

    Both ``words`` and queries must end with a separator, and query word ids must not exceed the largest in ``words``.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.order = _sort_suffixes(words)
        self._first_with = np.searchsorted(
            words[self.order], np.arange(words.max() + 2)
        )

    def search(
        self, query: np.ndarray, prune_after: int = 1
    ) -> Iterator[SuffixMatches]:
        """Binary-search every query suffix, extending the matches one word at a time until none remain.

        Beyond ``prune_after`` words, a suffix is pruned once its matches are just those of the preceding suffix
        minus the first word. A long shared passage is therefore extended once rather than from each of its words.
        """
        starts = np.flatnonzero(query != SEPARATOR_ID)
        low = self._first_with[query[starts]]
        high = self._first_with[query[starts] + 1]
        is_active, length = low < high, 1
        while is_active.any():
            starts = starts[is_active]
            low = low[is_active]
            high = high[is_active]
            yield SuffixMatches(length, starts, low, high)
            next_words = query[starts + length]
            prev_counts = high - low
            low = self._first_not_below(
                next_words, low, np.where(next_words == SEPARATOR_ID, low, high), length
            )
            high = self._first_not_below(
                next_words + 1,
                low,
                np.where(next_words == SEPARATOR_ID, low, high),
                length,
            )
            is_active = low < high
            if length >= prune_after:
                is_active[1:] &= (np.diff(starts) > 1) | (
                    (high - low)[:-1] < prev_counts[1:]
                )
            length += 1

    def _first_not_below(
        self, targets: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
    ) -> np.ndarray:
        """In each range of suffixes sharing ``depth`` words, find the first whose next word is at least the target."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = self.words[self.order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low


def _sort_suffixes(words: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied (Larsson and Sadakane, 2007)."""
    is_separator = words == SEPARATOR_ID
    order = np.flatnonzero(~is_separator)
    # Each separator gets a unique rank below all words, so comparisons never extend past one.
    rank = np.cumsum(is_separator)
    min_word_rank = int(is_separator.sum()) + 1
    tied = np.arange(len(order))
    keys = words[order]
    prefix_length = 1
    while len(tied):
        key_order = np.argsort(keys)
        keys = keys[key_order]
        suffixes = order[tied][key_order]
        order[tied] = suffixes
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffixes] = min_word_rank + np.maximum.accumulate(
            np.where(is_group_start, tied, 0)
        )
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * (len(words) + 1) + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order
