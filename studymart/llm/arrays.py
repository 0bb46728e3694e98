"""Vectorized operations on the bytes of a text batch, avoiding Python loops over characters or words."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

WHITE_SPACE = b" \t\n\v\f\r"
WORD_BYTES = bytes(byte not in WHITE_SPACE for byte in range(256))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > ends[:-1]
    return starts[is_run_start], ends[np.roll(is_run_start, -1)]


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from an array's bytes, split at the given offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Groups:
    """The elements of an array grouped by value. Group ids are assigned in ascending order of value."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        self._opens = mark_run_starts(keys[self._order])
        self._starts = np.flatnonzero(self._opens)
        self.examples = self._order[self._starts]
        self.sizes = np.diff(self._starts, append=len(keys))

    @cached_property
    def numbers(self) -> np.ndarray:
        """The group id of each element."""
        group_ids = np.empty(len(self._order), np.int64)
        group_ids[self._order] = np.cumsum(self._opens) - 1
        return group_ids

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        return operation.reduceat(values[self._order], self._starts)


@dataclass(frozen=True)
class Spans:
    """Sorted byte ranges within a batch. The spans of text ``i`` run from ``offsets[i]`` to ``offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        return lengths_to_segment_ids(self.counts)


class TextBatch:
    """A batch of texts stored in one contiguous UTF-8 buffer. Null texts are treated as empty."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def classes(self, table: bytes) -> np.ndarray:
        """Map each byte to its class using a 256-entry lookup table."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def count(self, table: bytes) -> np.ndarray:
        """Count the bytes with a nonzero class in each text."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.classes(table) != 0), self.offsets)
        )

    def runs(self, table: bytes = WORD_BYTES) -> Spans:
        """Return the maximal runs of bytes with the same nonzero class. The default table yields words."""
        classes = self.classes(table)
        is_boundary = np.append(mark_run_starts(classes), True)
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        nonzero_runs = np.flatnonzero(classes[boundaries[:-1]] != 0)
        starts = boundaries[nonzero_runs]
        return Spans(
            starts, boundaries[nonzero_runs + 1], np.searchsorted(starts, self.offsets)
        )

    @cached_property
    def octets(self) -> np.ndarray:
        """A strided view (not a copy) of the eight bytes starting at each position, as little-endian integers."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit content hash for each byte range."""
        lengths = ends - starts
        hashes = mix64(self.octets[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_ids = np.flatnonzero(lengths > 8)
        counts = (lengths[long_ids] - 1) // 8
        span_ids = np.repeat(long_ids, counts)
        offsets = 8 * concat_ranges(1, counts)
        blocks = (
            self.octets[starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        hashes[long_ids] += np.add.reduceat(
            mix64(blocks + offsets.astype(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(counts)[:-1],
        )
        return mix64(hashes + lengths.astype(np.uint64) * GOLDEN_GAMMA)


def hash_windows(
    hashes: np.ndarray, row_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each sliding window of ``width`` elements that lies within one row."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:num_windows].copy()
    for offset in range(1, width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += hashes[offset : offset + num_windows]
    starts = np.flatnonzero(row_ids[:num_windows] == row_ids[width - 1 :])
    return starts, mix64(window_hashes[starts])
