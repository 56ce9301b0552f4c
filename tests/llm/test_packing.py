"""Tests that sequence packing preserves all tokens and local search uses fewer bins than best fit alone."""

import math
import random
from itertools import chain, combinations, groupby

import numpy as np
import pytest

from foliolake.llm.bins import pack_best_fit_decreasing, improve_packing
from foliolake.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from tests.builders import collect_sorted
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_rows,
    reference_token_ids,
    random_text,
    with_colliding_columns,
)


@pytest.mark.parametrize(
    ("bins", "fewest"),
    [
        ([[6], [3], [9]], 2),
        ([[4, 4], [3, 3, 3], [3]], 2),
        ([[5, 2, 2], [5, 4], [2]], 2),
        ([[6], [6], [6]], 3),
    ],
    ids=["move", "one for one", "two for one", "nothing fits"],
)
def test_moves_and_swaps_minimize_bin_count(bins, fewest):
    improved_bins = improve_packing(bins, 10)
    assert len(improved_bins) == fewest and max(map(sum, improved_bins)) <= 10
    assert sorted(chain(*improved_bins)) == sorted(chain(*bins))


def pack_before_and_after_search(min_length, max_length, n_pieces):
    """Return random piece lengths, their best-fit-decreasing bins, and the bins after local search."""
    rng = random.Random(5)
    lengths = [rng.randint(min_length, max_length) for _ in range(n_pieces)]
    initial_bins = pack_best_fit_decreasing(lengths, 2048)
    improved_bins = improve_packing(initial_bins, 2048)
    assert (
        sorted(chain(*improved_bins)) == sorted(lengths)
        and max(map(sum, improved_bins)) <= 2048
    )
    return lengths, initial_bins, improved_bins


def test_local_search_reaches_lower_bound_missed_by_best_fit():
    lengths, initial_bins, improved_bins = pack_before_and_after_search(200, 600, 3000)
    assert len(initial_bins) > len(improved_bins) == math.ceil(sum(lengths) / 2048)


def test_local_search_stops_at_local_optimum_above_lower_bound():
    lengths, initial_bins, improved_bins = pack_before_and_after_search(400, 1000, 600)
    assert len(initial_bins) > len(improved_bins) > math.ceil(sum(lengths) / 2048)
    for emptier, fuller in combinations(sorted(improved_bins, key=sum), 2):
        outgoing_sums, incoming_sums = (
            {sum(subset) for n in range(3) for subset in combinations(items, n)}
            for items in (fuller, emptier)
        )
        assert not any(
            0 < incoming - outgoing <= 2048 - sum(fuller)
            for outgoing in outgoing_sums
            for incoming in incoming_sums
        )


def test_sequences_contain_all_pieces_without_gaps(spark):
    capacity, rng = 64, random.Random(6)
    rows = [
        *edge_case_rows(),
        (0, "a " * 63),
        (1, "a " * 64),
        *((n, random_text(n, rng.randint(1, 20))) for n in range(2, 200)),
    ]
    pieces_df = with_colliding_columns(
        chunk_documents(documents(spark, rows), capacity)
    )
    packed_df = pack_pieces(pieces_df, capacity, group_size=1000)
    expected = [
        (
            doc_id,
            start // capacity,
            start,
            len(ids[start : start + capacity]),
            ids[start : start + capacity].tobytes(),
        )
        for doc_id, text in rows
        for ids in [np.array([*reference_token_ids(text), 0], "<u4")]
        for start in range(0, len(ids), capacity)
    ]
    assert collect_sorted(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == sort_rows(expected)

    placements = collect_sorted(packed_df, "sequence_id", "offset", "length", "ids")
    sequences = []
    for sequence_id, sequence_rows in groupby(placements, lambda row: row[0]):
        _, offsets, lengths, ids = zip(*sequence_rows)
        assert (
            list(offsets) == np.cumsum([0, *lengths])[:-1].tolist()
            and sum(lengths) <= capacity
        )
        sequences.append((sequence_id, b"".join(ids)))
    assert (
        collect_sorted(assemble_sequences(packed_df), "sequence_id", "ids") == sequences
    )
    n_groups = len({sequence_id >> 32 for sequence_id, _ in sequences})
    assert (
        1 < n_groups
        and len(sequences) <= sum(row[3] for row in expected) / capacity + 2 * n_groups
    )


def test_empty_input_produces_no_sequences(spark):
    assert pack_pieces(chunk_documents(documents(spark, []))).isEmpty()
