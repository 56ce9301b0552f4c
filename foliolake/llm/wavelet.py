"""The wavelet matrix (Information Systems 47, 2015): a sequence of ids stored as one bit plane per bit.

The first plane holds every id's most significant bit. The ids are then stably sorted by that bit, the second
plane holds their next bit in the new order, and so on. Rank and select on a plane map positions between
consecutive orders. This supports access (the id at a position), rank (an id's count before a position) and
select (the position of its k-th occurrence) in one step per plane, without a separate index.
"""

from __future__ import annotations

import numpy as np

_BLOCK_BITS = 512
_BLOCK_BYTES = _BLOCK_BITS // 8
_PREFIX_MASKS = np.packbits(
    np.tri(_BLOCK_BITS, k=-1, dtype=bool), axis=1, bitorder="little"
).view("<u8")
_QUERIES_PER_BATCH = 1 << 14


class BitPlane:
    """A bit vector that supports rank and select by storing one cumulative popcount per 512-bit block."""

    def __init__(self, packed: np.ndarray, length: int) -> None:
        self._bytes = packed
        self._blocks = packed.view("<u8").reshape(-1, _BLOCK_BITS // 64)
        popcounts = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.length = length
        self.n_zeros = length - int(popcounts.sum())

    def bits(self) -> np.ndarray:
        return np.unpackbits(self._bytes, count=self.length, bitorder="little").view(
            bool
        )

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (self._bytes[positions >> 3] >> (positions & 7)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, offset = np.divmod(positions, _BLOCK_BITS)
        ones_in_block = np.bitwise_count(
            self._blocks[block] & _PREFIX_MASKS[offset]
        ).sum(axis=1, dtype=np.int64)
        return self._ones_before[block] + ones_in_block

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th (zero-based) occurrence of ``bit`` for each k in ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else np.arange(len(self._blocks)) * _BLOCK_BITS - self._ones_before
        )
        block = np.searchsorted(block_ranks, ranks, side="right") - 1
        matches = (
            np.unpackbits(self._blocks[block].view(np.uint8), axis=1, bitorder="little")
            == bit
        )
        match_counts = np.cumsum(matches, axis=1, dtype=np.int16)
        return block * _BLOCK_BITS + (
            match_counts <= (ranks - block_ranks[block])[:, None]
        ).sum(axis=1)

    def follow(self, bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map ``positions`` to the next plane, given the ids' ``bits`` in this plane."""
        ones_before = self.rank(positions)
        return np.where(bits, self.n_zeros + ones_before, positions - ones_before)


class WaveletMatrix:
    """A sequence of ``length`` ids stored as ``planes``: one row of packed bits per id bit, most significant first."""

    def __init__(self, planes: np.ndarray, length: int) -> None:
        self.planes = planes
        self.length = length
        self._levels = [
            (len(planes) - 1 - level, BitPlane(row, length))
            for level, row in enumerate(planes)
        ]

    @staticmethod
    def plane_bytes(length: int) -> int:
        """Return a plane's size in bytes, padded to whole blocks with room for the one-past-the-end position."""
        return (length // _BLOCK_BITS + 1) * _BLOCK_BYTES

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = np.zeros((max_id.bit_length(), cls.plane_bytes(len(ids))), np.uint8)
        for shift, plane in zip(reversed(range(len(planes))), planes):
            bits = (ids & (1 << shift)) != 0
            packed = np.packbits(bits, bitorder="little")
            plane[: len(packed)] = packed
            ids = np.concatenate([np.compress(~bits, ids), np.compress(bits, ids)])
        return cls(planes, len(ids))

    def decode(self) -> np.ndarray:
        """Reconstruct all ids by inverting the sorts from the last plane to the first."""
        ids = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in reversed(self._levels):
            bits, unsorted = plane.bits(), np.empty_like(ids)
            unsorted[np.flatnonzero(~bits)] = ids[: plane.n_zeros]
            unsorted[np.flatnonzero(bits)] = ids[plane.n_zeros :] | (1 << shift)
            ids = unsorted
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for shift, plane in self._levels:
            bits = plane.get(positions)
            ids |= bits << shift
            positions = plane.follow(bits, positions)
        return ids

    def rank(self, ids: np.ndarray, ends: np.ndarray | int) -> np.ndarray:
        """Count the occurrences of each id before the corresponding position in ``ends``."""
        start, end = self._last_range(ids, ends)
        return end - start

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return all positions of ``token_id`` in ascending order."""
        (start,), (end,) = self._last_range(np.array([token_id]), self.length)
        batches = [np.zeros(0, np.int64)]
        for batch_start in range(start, end, _QUERIES_PER_BATCH):
            positions = np.arange(
                batch_start, min(batch_start + _QUERIES_PER_BATCH, end)
            )
            for shift, plane in reversed(self._levels):
                bit = (token_id >> shift) & 1
                positions = plane.select(bit, positions - bit * plane.n_zeros)
            batches.append(positions)
        return np.concatenate(batches)

    def _last_range(
        self, ids: np.ndarray, ends: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the contiguous range that each id's occurrences before ``ends`` occupy after the final sort."""
        start = np.zeros(len(ids), np.int64)
        end = np.where(ids >> len(self.planes) == 0, ends, start)
        for shift, plane in self._levels:
            bits = (ids >> shift) & 1
            start = plane.follow(bits, start)
            end = plane.follow(bits, end)
        return start, end
