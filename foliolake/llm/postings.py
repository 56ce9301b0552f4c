"""Top-k retrieval for one query on one shard, using hybrid term-at-a-time and document-at-a-time evaluation.

Based on Fontoura et al. (2011). Short posting lists are cheap to scan in full, so their scores are summed into
accumulators. These form one additional list whose upper bound is its true maximum, which is far tighter than the
sum of the short lists' bounds. All lists are then traversed with MaxScore (Turtle and Flood, 1995): non-essential
lists, which cannot put a document in the top k on their own, are only probed and never scanned.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np


class Postings(NamedTuple):
    """A posting list: ascending document numbers, their integer scores, and the maximum score as an upper bound."""

    documents: np.ndarray
    scores: np.ndarray
    bound: int


class Ranking(NamedTuple):
    """The top ``(score, document)`` pairs, best first, and the number of postings visited during traversal."""

    best: list[tuple[int, int]]
    n_visited: int


def merge_postings(posting_lists: Sequence[Postings]) -> Postings:
    """Merge posting lists term-at-a-time, summing the scores of each document."""
    totals = np.zeros(
        max(int(postings.documents[-1]) for postings in posting_lists) + 1, np.int64
    )
    for postings in posting_lists:
        totals[postings.documents] += postings.scores
    documents = np.flatnonzero(totals)
    return Postings(documents, totals[documents], int(totals.max()))


def top_k_documents(
    posting_lists: Sequence[Postings], k: int, max_short_length: int
) -> Ranking:
    """Return the ``k`` documents with the highest positive total scores.

    Ties go to the lower document number. Every posting list must be non-empty.
    """
    lists_to_traverse = [
        postings
        for postings in posting_lists
        if len(postings.documents) > max_short_length
    ]
    threshold = 0
    if short_lists := [
        postings
        for postings in posting_lists
        if len(postings.documents) <= max_short_length
    ]:
        documents, partial_scores, bound = merge_postings(short_lists)
        if len(partial_scores) >= k:
            # Long lists can only increase scores, so at least k documents will reach the k-th highest partial score.
            threshold = int(np.partition(partial_scores, -k)[-k]) - 1
        is_candidate = (
            partial_scores + sum(postings.bound for postings in lists_to_traverse)
            > threshold
        )
        lists_to_traverse.append(
            Postings(documents[is_candidate], partial_scores[is_candidate], bound)
        )
    return _traverse_postings(
        sorted(lists_to_traverse, key=lambda postings: postings.bound), k, threshold
    )


def _traverse_postings(
    posting_lists: Sequence[Postings], k: int, threshold: int
) -> Ranking:
    """Run document-at-a-time MaxScore over lists sorted by upper bound, keeping the top ``k`` above ``threshold``."""
    documents = [memoryview(postings.documents) for postings in posting_lists]
    scores = [memoryview(postings.scores) for postings in posting_lists]
    lengths = [len(doc_numbers) for doc_numbers in documents]
    cursors = [0] * len(posting_lists)
    cumulative_bounds = list(accumulate(postings.bound for postings in posting_lists))
    heap: list[tuple[int, int]] = []
    n_visited = 0
    # Lists before this index are non-essential: even combined they cannot exceed the threshold, so they supply no candidates.
    first_essential = bisect_right(cumulative_bounds, threshold)
    while essential := [
        i for i in range(first_essential, len(posting_lists)) if cursors[i] < lengths[i]
    ]:
        document, score = min([documents[i][cursors[i]] for i in essential]), 0
        for i in essential:
            if documents[i][cursors[i]] == document:
                score += scores[i][cursors[i]]
                cursors[i] += 1
                n_visited += 1
        for i in range(first_essential - 1, -1, -1):
            if score + cumulative_bounds[i] <= threshold:
                break
            cursor = cursors[i] = bisect_left(documents[i], document, cursors[i])
            n_visited += 1
            if cursor < lengths[i] and documents[i][cursor] == document:
                score += scores[i][cursor]
        if score > threshold:
            (heapq.heappush if len(heap) < k else heapq.heapreplace)(
                heap, (score, -document)
            )
            if len(heap) == k:
                threshold = heap[0][0]
                first_essential = bisect_right(cumulative_bounds, threshold)
    return Ranking(
        [
            (score, -negated_document)
            for score, negated_document in sorted(heap, reverse=True)
        ],
        n_visited,
    )
