"""Suffix sorting based on prefix-free parsing (Boucher et al., 2019).

A rolling hash selects some fixed-width strings as *triggers*, and a phrase spans from one trigger through the next.
Each text suffix is then a phrase suffix followed by a parse suffix. No phrase suffix is a prefix of another, so text
suffixes sort by their rank in the dictionary of distinct phrases, with ties broken by the rank of the following parse
suffix. Each distinct phrase is sorted only once, regardless of how often it occurs.

Finding duplicate substrings of ``length`` bytes only requires sorting to that depth. Triggers are chosen so that every
window of that length contains a complete trigger, and identical windows share the same first trigger. Suffixes can
therefore be sharded by trigger and sorted independently. This module implements the array operations for a single
block of texts and a single shard.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from studymart.llm.arrays import (
    GOLDEN_GAMMA,
    Groups,
    TextBatch,
    mark_run_starts,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

_SEED_BYTES = 4
_SEED_MULTIPLIER = np.uint32(0x9E3779B1)
_HASH_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class Phrases:
    """Phrase occurrences: the text ``row``, the ``start`` of the closing trigger, and its 64-bit ``trigger`` hash.

    ``before`` counts the phrase bytes preceding that trigger, and ``after`` counts the bytes following it that a window
    starting in the phrase can cover. An occurrence represents all windows within this span.
    """

    row: np.ndarray
    start: np.ndarray
    trigger: np.ndarray
    before: np.ndarray
    after: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "Phrases":
        return Phrases(
            self.row[index],
            self.start[index],
            self.trigger[index],
            self.before[index],
            self.after[index],
        )


@dataclass(frozen=True)
class PrefixFreeParser:
    """A prefix-free parser for finding duplicate substrings of ``length`` bytes."""

    length: int

    def __post_init__(self):
        if not 8 <= self.length <= 500:
            raise ValueError("The length of a repeat must be between 8 and 500 bytes")

    @property
    def width(self) -> int:
        """The trigger width in bytes: the largest that guarantees every window contains a trigger."""
        return (self.length + _SEED_BYTES + 1) // 2

    @property
    def reach(self) -> int:
        """The number of bytes in a window, excluding its trigger."""
        return self.length - self.width

    @cached_property
    def entry(self) -> np.dtype:
        """The record dtype for an occurrence sent to a shard: the phrase, the bytes that follow it, and its origin."""
        phrase_fields = [
            ("trigger", "<u8"),
            ("size", "u1"),
            ("bytes", "u1", self.reach),
        ]
        suffix_fields = [("bytes", "u1", self.reach), ("size", "u1")]
        return np.dtype(
            [
                ("phrase", phrase_fields),
                ("sequel", suffix_fields),
                ("slot", "<u4"),
                ("owner", "<i8"),
            ]
        )

    def parse(self, texts: TextBatch) -> Phrases:
        """Return the phrases in which at least one window starts. Phrases never cross text boundaries."""
        start = self._trigger_starts(texts.data)
        row = np.searchsorted(texts.offsets, start, side="right") - 1
        in_bounds = start + self.width <= texts.offsets[row + 1]
        row, start = row[in_bounds], start[in_bounds]
        before = np.minimum(
            np.diff(start, prepend=-1) - 1, start - texts.offsets[row]
        ).clip(max=self.reach)
        after = (texts.offsets[row + 1] - start - self.width).clip(max=self.reach)
        phrases = Phrases(
            row, start, _hash_ranges(texts, start, start + self.width), before, after
        )
        return phrases[before + after >= self.reach]

    def _trigger_starts(self, data: np.ndarray) -> np.ndarray:
        """Return the start offsets of triggers: strings whose minimum four-byte rolling hash is at their start or end.

        This depends only on the string itself, as prefix-freeness requires, and unlike modulo-based selection it
        bounds the phrase length (Edgar, "Syncmers are more sensitive than minimizers", 2021).
        """
        if len(data) < self.width:
            return np.zeros(0, np.int64)
        hashes = (
            np.ndarray(len(data) - _SEED_BYTES + 1, "<u4", data, strides=(1,))
            * _SEED_MULTIPLIER
        )
        minima = hashes
        window_size = 1
        hashes_per_trigger = self.width - _SEED_BYTES + 1
        while window_size < hashes_per_trigger:
            step = min(window_size, hashes_per_trigger - window_size)
            minima = np.minimum(minima[:-step], minima[step:])
            window_size = window_size + step
        return np.flatnonzero(
            (minima == hashes[: len(minima)])
            | (minima == hashes[hashes_per_trigger - 1 :])
        )

    def split_into_windows(self, phrases: Phrases, mask: np.ndarray) -> Phrases:
        """Expand each occurrence selected by ``mask`` into one occurrence per window."""
        counts = np.where(mask, phrases.before + phrases.after - self.reach + 1, 1)
        phrase_idx = lengths_to_segment_ids(counts)
        expanded = phrases[phrase_idx]
        before = expanded.before - concat_ranges(0, counts)
        after = np.where(mask[phrase_idx], self.reach - before, expanded.after)
        return Phrases(expanded.row, expanded.start, expanded.trigger, before, after)

    def contents(self, texts: TextBatch, phrases: Phrases) -> np.ndarray:
        """Return a content hash per occurrence. Occurrences that represent the same windows have the same hash."""
        span_hashes = _hash_ranges(
            texts,
            phrases.start - phrases.before,
            phrases.start + self.width + phrases.after,
        )
        return span_hashes + phrases.before.astype(np.uint64) * GOLDEN_GAMMA

    def entries(
        self, texts: TextBatch, phrases: Phrases, owners: np.ndarray
    ) -> np.ndarray:
        """Convert occurrences to ``entry`` records, indexed by ``slot``. Bytes outside each span are zeroed."""
        preceding_bytes = sliding_window_view(
            np.pad(texts.data, self.reach), self.reach
        )
        positions = np.arange(self.reach)
        entries = np.zeros(len(owners), self.entry)
        phrase = entries["phrase"]
        suffix = entries["sequel"]
        phrase["trigger"], phrase["size"], suffix["size"] = (
            phrases.trigger,
            phrases.before,
            phrases.after,
        )
        phrase["bytes"] = preceding_bytes[phrases.start] * (
            positions >= self.reach - phrases.before[:, None]
        )
        suffix["bytes"] = preceding_bytes[phrases.start + self.length] * (
            positions < phrases.after[:, None]
        )
        entries["slot"], entries["owner"] = np.arange(len(owners)), owners
        return entries

    def repeated_windows(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the entry index and trigger offset of each window that also occurs with a smaller ``owner``."""
        dictionary_ranks, phrase_ends = self._dictionary_order(entries["phrase"])
        parse_ranks, prefix_groups = self._parse_order(entries["sequel"])

        min_offsets = self.reach - entries["sequel"]["size"].astype(np.int64)
        counts = entries["phrase"]["size"] - min_offsets + 1
        entry_idx = lengths_to_segment_ids(counts)
        trigger_offsets = concat_ranges(min_offsets, counts)
        dict_keys = dictionary_ranks[phrase_ends[entry_idx] - trigger_offsets]
        parse_keys = parse_ranks[entry_idx]

        suffix_array = np.argsort(dict_keys * len(entries) + parse_keys)
        entry_idx = entry_idx[suffix_array]
        trigger_offsets = trigger_offsets[suffix_array]
        is_run_start = mark_run_starts(
            dict_keys[suffix_array],
            prefix_groups[self.reach - trigger_offsets, parse_keys[suffix_array]],
        )
        owners = np.ascontiguousarray(entries["owner"])[entry_idx]
        is_duplicate = (
            owners
            > np.minimum.reduceat(owners, np.flatnonzero(is_run_start))[
                np.cumsum(is_run_start) - 1
            ]
        )
        return entry_idx[is_duplicate], trigger_offsets[is_duplicate]

    def _dictionary_order(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix ranks of the concatenated distinct phrases, and the end position of each entry's phrase.

        The closing trigger is never split, so it counts as a single symbol. Suffixes are sorted by prefix doubling.
        """
        _, unique_idx, phrase_ids = np.unique(
            _as_byte_strings(phrases), return_index=True, return_inverse=True
        )
        dictionary = phrases[unique_idx]
        sizes = dictionary["size"].astype(np.int64) + 1
        symbols = np.column_stack(
            [dictionary["bytes"], 256 + Groups(dictionary["trigger"]).numbers]
        )
        ranks = symbols[np.arange(self.reach, -1, -1) < sizes[:, None]]
        ends = lengths_to_offsets(sizes)[1:] - 1
        next_idx = np.minimum(np.arange(len(ranks)) + 1, np.repeat(ends, sizes))
        for _ in range(self.reach.bit_length()):
            ranks = Groups(ranks << 32 | ranks[next_idx]).numbers
            next_idx = next_idx[next_idx]
        return ranks, ends[phrase_ids]

    def _parse_order(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytewise rank of the parse suffix after each entry, and a table of common-prefix group ids.

        Two suffixes share their first ``n`` bytes if and only if their ranks have the same group id in row ``n``.
        """
        suffix_array = np.argsort(_as_byte_strings(suffixes))
        sorted_bytes = suffixes["bytes"][suffix_array]
        sizes = suffixes["size"][suffix_array]
        match_lengths = np.logical_and.accumulate(
            sorted_bytes[1:] == sorted_bytes[:-1], axis=1
        ).sum(axis=1)
        lcp_array = np.append(
            0, np.minimum(match_lengths, np.minimum(sizes[1:], sizes[:-1]))
        )
        prefix_groups = np.cumsum(
            lcp_array < np.arange(self.reach + 1)[:, None], axis=1, dtype=np.int32
        )
        return np.argsort(suffix_array), prefix_groups


def _as_byte_strings(records: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(records).view(f"V{records.itemsize}")


def _hash_ranges(texts: TextBatch, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges in batches: they overlap, so their total size can be many times that of the texts."""
    batches = (
        slice(offset, offset + _HASH_BATCH_SIZE)
        for offset in range(0, len(starts) + 1, _HASH_BATCH_SIZE)
    )
    return np.concatenate([texts.hash(starts[batch], ends[batch]) for batch in batches])
