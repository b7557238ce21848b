"""Elias-Fano encoding of non-decreasing integer sequences, with vectorized lookups."""

from typing import NamedTuple

import numpy as np

_BYTE_LOW_BITS = np.uint64(0x0101010101010101)
_BYTE_HIGH_BITS = _BYTE_LOW_BITS << np.uint64(7)
_MAX_BIT_WIDTH = 56
# Row b lists the positions of the set bits in byte b.
_SET_BIT_POSITIONS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
).astype(np.uint8)


class EliasFano(NamedTuple):
    """A sequence stored as packed low bits and unary-coded high bits (a 1 per value and a 0 before each bucket).

    ``shape`` holds the number of low bits and the number of buckets. ``ones`` and ``zeros`` hold the cumulative bit
    counts before each 64-bit word of ``high``. All five fields are flat arrays, so they can be memory-mapped.
    """

    shape: np.ndarray
    low: np.ndarray
    high: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing array of non-negative integers."""
        values = np.ascontiguousarray(values, "<i8")
        width = min(
            max(0, (int(values[-1]) // len(values)).bit_length() - 1), _MAX_BIT_WIDTH
        )
        low_bits = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little"
        )
        low = np.append(np.packbits(low_bits, bitorder="little"), np.zeros(8, np.uint8))

        num_buckets = (int(values[-1]) >> width) + 1
        unary = np.zeros((len(values) + num_buckets + 65) // 64 * 64, bool)
        unary[(values >> width) + np.arange(1, len(values) + 1)] = True
        high = np.packbits(unary, bitorder="little").view("<u8")
        ones = np.bitwise_count(high).cumsum(dtype=np.uint32) - np.bitwise_count(high)
        return cls(
            np.array([width, num_buckets]),
            low,
            high,
            ones,
            64 * np.arange(len(high), dtype=np.uint32) - ones,
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        buckets = self._select(positions, bit=1) - positions - 1
        return buckets << int(self.shape[0]) | self._low_at(positions)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first value >= each target, and whether that value is an exact match."""
        width, num_buckets = self.shape.tolist()
        bucket = np.minimum(targets >> width, num_buckets)
        target_low_bits = targets & (1 << width) - 1
        lower = self._select(bucket, bit=0) - bucket
        bucket_end = self._select(bucket + 1, bit=0) - bucket - 1
        upper = bucket_end.copy()
        active = np.flatnonzero(lower < bucket_end)
        while len(active):
            left, right = lower[active], upper[active]
            middle = left + right >> 1
            is_below = self._low_at(middle) < target_low_bits[active]
            lower[active] = left = np.where(is_below, middle + 1, left)
            upper[active] = right = np.where(is_below, right, middle)
            active = active[left < right]
        return lower, (lower < bucket_end) & (self._low_at(lower) == target_low_bits)

    def _low_at(self, positions: np.ndarray) -> np.ndarray:
        width = int(self.shape[0])
        unaligned_words = np.ndarray(len(self.low) - 7, "<i8", self.low, strides=(1,))
        bit_offsets = positions * width
        return unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << width) - 1

    def _select(self, ranks: np.ndarray, bit: int) -> np.ndarray:
        """Return the position in ``high`` of the k-th occurrence of ``bit``, for each zero-based k in ``ranks``."""
        prefix_counts = self.ones if bit else self.zeros
        word_index = prefix_counts.searchsorted(ranks.astype(np.uint32), "right") - 1
        words = self.high[word_index] if bit else ~self.high[word_index]
        rank = (ranks - prefix_counts[word_index]).view(np.uint64)
        # Each byte of ``byte_sums`` is an inclusive cumulative popcount; all eight are compared with the rank at once.
        byte_sums = (
            np.bitwise_count(words.view(np.uint8)).view(np.uint64) * _BYTE_LOW_BITS
        )
        shift = (
            np.bitwise_count(
                (rank * _BYTE_LOW_BITS | _BYTE_HIGH_BITS) - byte_sums & _BYTE_HIGH_BITS
            )
            << 3
        )
        lookup_index = (words >> shift & 255) << 3 | rank - (
            byte_sums << 8 >> shift & 255
        )
        return (word_index << 6) + (
            shift + _SET_BIT_POSITIONS.ravel()[lookup_index.view(np.int64)]
        )
