"""Elias-Fano encoding of a non-decreasing sequence, with random access.

``n`` values up to ``u`` take about ``2 + log2(u / n)`` bits each. The low bits of all values are packed contiguously.
The high bits are unary coded: element ``i`` sets bit ``high + i`` of a bit vector, so reading it means finding the
``i``-th set bit. The position of every ``SAMPLE_RATE``-th set bit is stored as a 32-bit skip pointer for that search.
"""

import struct
from dataclasses import dataclass

import numpy as np

SAMPLE_RATE = 128
_HEADER = struct.Struct("<III")

_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_POPCOUNT_TABLE = _BITS.sum(axis=1, dtype=np.int64)
_SELECT_IN_BYTE_TABLE = np.argsort(1 - _BITS, axis=1, kind="stable")


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_width: int
    samples: np.ndarray
    low_bits: np.ndarray
    high_bits: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing sequence of non-negative integers."""
        values = np.asarray(values, np.int64)
        if not len(values) or (np.diff(values, prepend=0) < 0).any():
            raise ValueError(
                "The values must be a non-empty, non-negative and non-decreasing sequence"
            )
        low_width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        low = (values[:, None] >> np.arange(low_width)) & 1
        positions = (values >> low_width) + np.arange(len(values))
        high = np.zeros(positions[-1] + 1, bool)
        high[positions] = True
        packed = (np.packbits(bits, bitorder="little") for bits in (low, high))
        return cls(
            len(values), low_width, positions[::SAMPLE_RATE].astype("<u4"), *packed
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        count, low_width, high_size = _HEADER.unpack_from(data)
        sizes = (4 * -(-count // SAMPLE_RATE), -(-count * low_width // 8), high_size)
        samples, low, high, _ = np.split(
            np.frombuffer(data, np.uint8, offset=_HEADER.size), np.cumsum(sizes)
        )
        if len(high) != high_size:
            raise ValueError("The encoded sequence is cut short")
        return cls(count, low_width, samples.view("<u4"), low, high)

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.count, self.low_width, len(self.high_bits))
        return (
            header
            + self.samples.tobytes()
            + self.low_bits.tobytes()
            + self.high_bits.tobytes()
        )

    def select(self, indices) -> np.ndarray:
        """Return the values at the given indices without decoding the rest of the sequence."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"The sequence has {self.count} values")
        shifts = np.arange(self.low_width)
        bit_positions = indices[:, None] * self.low_width + shifts
        low = (
            ((self.low_bits[bit_positions >> 3] >> (bit_positions & 7)) & 1) << shifts
        ).sum(axis=1)
        return (self._set_bit(indices) - indices) << self.low_width | low

    def _set_bit(self, indices: np.ndarray) -> np.ndarray:
        """Find the position of each ``index``-th set bit, skipping bytes by popcount from the preceding sample."""
        sample_positions = self.samples[indices // SAMPLE_RATE].astype(np.int64)
        byte_index = sample_positions >> 3
        to_skip = (
            indices % SAMPLE_RATE
            + _POPCOUNT_TABLE[
                self.high_bits[byte_index] & ((1 << (sample_positions & 7)) - 1)
            ]
        )
        while (
            should_advance := to_skip
            >= (popcounts := _POPCOUNT_TABLE[self.high_bits[byte_index]])
        ).any():
            to_skip -= popcounts * should_advance
            byte_index += should_advance
        return (
            8 * byte_index + _SELECT_IN_BYTE_TABLE[self.high_bits[byte_index], to_skip]
        )
