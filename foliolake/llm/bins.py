"""Bin packing for one bounded group of pieces: best-fit decreasing, followed by a swap-based local search.

A bin is a list of piece lengths. Pieces of equal length are interchangeable, so individual pieces are
assigned to bins only after packing.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations

Bin = list[int]
PieceCombination = tuple[int, ...]


class _SizeIndex:
    """Stacks of items keyed by size, with a bitset of the available sizes for fast nearest-size lookups."""

    def __init__(self) -> None:
        self._stacks: dict[int, list] = defaultdict(list)
        self._sizes = 0

    def put(self, size: int, item: object) -> None:
        self._stacks[size].append(item)
        self._sizes |= 1 << size

    def top(self, size: int):
        return self._stacks[size][-1]

    def take(self, size: int):
        item = self._stacks[size].pop()
        if not self._stacks[size]:
            self._sizes ^= 1 << size
        return item

    def largest_up_to(self, limit: int) -> int:
        """Return the largest available size that is at most ``limit``, or -1 if there is none."""
        return (self._sizes & ((2 << limit) - 1)).bit_length() - 1

    def smallest_from(self, limit: int) -> int:
        """Return the smallest available size that is at least ``limit``, or -1 if there is none."""
        high_bits = self._sizes >> limit
        return limit + (high_bits & -high_bits).bit_length() - 1 if high_bits else -1


def pack_best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Place each piece, longest first, in the bin with the least free space that still fits it."""
    bins: list[Bin] = []
    bins_by_free_space = _SizeIndex()
    for length in sorted(lengths, reverse=True):
        free_space = bins_by_free_space.smallest_from(length)
        if free_space < 0:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        else:
            target_bin = bins_by_free_space.take(free_space)
        target_bin.append(length)
        bins_by_free_space.put(free_space - length, target_bin)
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Swap pieces between underfilled bins while doing so increases the sum of squared bin loads.

    Every swap moves tokens from an emptier bin to a fuller one, concentrating free space in a few
    bins until one of them is empty. The search also stops when the bin count reaches its lower bound.
    """
    bins = [list(pieces) for pieces in bins]
    min_bins = -(-sum(map(sum, bins)) // capacity)
    while len(bins) > min_bins and _run_swap_pass(
        [pieces for pieces in bins if sum(pieces) < capacity], capacity
    ):
        bins = [pieces for pieces in bins if pieces]
    return bins


def _run_swap_pass(bins: list[Bin], capacity: int) -> bool:
    """Fill each bin, fullest first, by swapping with the remaining bins. Return whether any piece moved."""
    bins.sort(key=sum, reverse=True)
    candidates = _SwapCandidates(bins)
    heap = [(-sum(pieces), bin_index) for bin_index, pieces in enumerate(bins)]
    moved, tied_bins = False, []
    while heap:
        priority, bin_index = heapq.heappop(heap)
        receiver = bins[bin_index]
        if sum(receiver) != -priority:
            heapq.heappush(heap, (-sum(receiver), bin_index))
            continue
        while tied_bins and tied_bins[-1][0] != priority:
            candidates.withdraw(tied_bins.pop()[1])
        candidates.withdraw(bin_index)
        while swap := candidates.best_for(receiver, capacity):
            outgoing, donor_index, incoming = swap
            _swap_pieces(receiver, outgoing, incoming)
            _swap_pieces(bins[donor_index], incoming, outgoing)
            candidates.renew(donor_index)
            moved = True
        # An unchanged bin can still be a donor for another bin with the same load.
        if sum(receiver) == -priority:
            candidates.renew(bin_index)
            tied_bins.append((priority, bin_index))
    return moved


class _SwapCandidates:
    """Single pieces and pairs available from donor bins, indexed by total length.

    Entries are tagged with a per-bin version number, and stale entries are removed lazily on lookup.
    """

    def __init__(self, bins: list[Bin]) -> None:
        self._bins = bins
        self._shelf = _SizeIndex()
        self._editions = [0] * len(bins)
        for bin_index in range(len(bins)):
            self.renew(bin_index)

    def withdraw(self, bin_index: int) -> None:
        self._editions[bin_index] += 1

    def renew(self, bin_index: int) -> None:
        self.withdraw(bin_index)
        for combination in _piece_combinations(self._bins[bin_index]):
            self._shelf.put(
                sum(combination), (bin_index, self._editions[bin_index], combination)
            )

    def best_for(
        self, receiver: Bin, capacity: int
    ) -> tuple[PieceCombination, int, PieceCombination] | None:
        """Return the swap that adds the most load to ``receiver``, or None if no swap increases it.

        The result is ``(outgoing, donor_index, incoming)``. An empty ``outgoing`` is a one-way move.
        """
        free_space = capacity - sum(receiver)
        best_gain = 0
        best_swap = None
        for outgoing in [(), *_piece_combinations(receiver)] if free_space else []:
            size = self._largest_up_to(sum(outgoing) + free_space)
            if size - sum(outgoing) > best_gain:
                donor_index, _, incoming = self._shelf.top(size)
                best_gain = size - sum(outgoing)
                best_swap = (outgoing, donor_index, incoming)
        return best_swap

    def _largest_up_to(self, limit: int) -> int:
        while (size := self._shelf.largest_up_to(limit)) >= 0:
            bin_index, version, _ = self._shelf.top(size)
            if version == self._editions[bin_index]:
                break
            self._shelf.take(size)
        return size


def _piece_combinations(pieces: Bin) -> list[PieceCombination]:
    """Return all distinct combinations of one or two pieces."""
    lengths = sorted(set(pieces))
    equal_length_pairs = [
        (length, length) for length in lengths if pieces.count(length) > 1
    ]
    return [*combinations(lengths, 1), *combinations(lengths, 2), *equal_length_pairs]


def _swap_pieces(
    pieces: Bin, outgoing: PieceCombination, incoming: PieceCombination
) -> None:
    for length in outgoing:
        pieces.remove(length)
    pieces.extend(incoming)
