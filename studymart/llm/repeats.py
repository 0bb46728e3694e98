"""Exact substring deduplication: remove passages found in earlier documents by suffix sorting a prefix-free parse.

The distinct texts are partitioned into *blocks* and their suffixes into *shards*, both of bounded size. Then:

1. Each block is parsed and emits four bytes per trigger. The shards report which triggers occur more than once; the
   phrases of all other triggers cannot be part of a repeat.
2. Each block deduplicates and emits its remaining phrases. Each shard sorts its suffixes (see ``prefix_free``), making
   equal windows adjacent, and reports every occurrence but the earliest.
3. Each block merges those windows into spans.

The phrases of a very frequent trigger would skew its shard. They are split into individual windows and partitioned by
window hash instead, so a shard receives at most one copy of a window from each block.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studymart.llm.arrays import (
    Groups,
    TextBatch,
    mark_run_starts,
    to_list_array,
    merge_intervals,
)
from studymart.llm.frames import look_up, unpack_columns, text_or_empty, pack_columns
from studymart.llm.packets import cogroup_packets, map_groups, pack, unpack
from studymart.llm.prefix_free import PrefixFreeParser, Phrases
from studymart.llm.tasks import Columns, add_columns
from studymart.operators.joins import MAX_BROADCAST_ROWS
from studymart.operators.rows import first_per_key, union_all
from studymart.sources.scratch import materialize

MIN_REPEAT_BYTES = 50
BLOCK_BYTES = 3 << 20
FREQUENT_TRIGGER = 4096

_MAX_OWNER_ID = (1 << 63) - 1
_SHARDS_PER_BLOCK = 2
_SPANS_TYPE = "array<struct<start: long, end: long>>"
# A count record packs 28 bits of a trigger's hash with its log2 count. A collision only adds an unnecessary candidate.
_COUNT_DTYPE = np.dtype("<u4")
_COUNT_BITS = 15
_MATCH_RESULT_DTYPE = np.dtype([("slot", "<u4"), ("before", "u1"), ("after", "u1")])


def find_repeats(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    block_bytes: int = BLOCK_BYTES,
    frequent: int = FREQUENT_TRIGGER,
) -> DataFrame:
    """Add ``n_bytes`` and ``spans``: the maximal runs of UTF-8 bytes that repeat an earlier document.

    A byte is in a span if it lies in a substring of ``length`` bytes that also occurs in a document with a smaller
    ``doc_id``. A span has a zero-based ``start`` and an exclusive ``end``. Repeats within one document or between rows
    with the same id are ignored, so duplicate rows get identical results. Null ids sort last, and null text is treated
    as empty. Phrases are compared by 64-bit hash. ``block_bytes`` and ``frequent`` only affect partitioning.
    """
    text = text_or_empty()
    owner = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_OWNER_ID))
    keys = {
        "digest": F.unhex(F.sha2(text, 256)),
        "owner": owner,
        "n_bytes": F.octet_length(text).cast("long"),
    }
    texts = docs.select(
        text.alias("text"), *(column.alias(name) for name, column in keys.items())
    )
    texts = texts.filter(F.col("n_bytes") >= length)

    aggregations = (F.min("owner").alias("first_owner"), F.count("*").alias("copies"))
    digest_stats = materialize(texts.groupBy("digest", "n_bytes").agg(*aggregations))
    total_bytes, duplicate_count = digest_stats.agg(
        F.sum("n_bytes"), F.count_if(F.col("copies") > 1)
    ).first()
    duplicates = digest_stats.filter("copies > 1").select("digest", "first_owner")

    block_count = (total_bytes or 0) // block_bytes + 1
    blocks = _deduplicate_texts(texts, duplicates, duplicate_count).select(
        F.pmod(F.xxhash64("digest"), F.lit(block_count)).alias("block"),
        "digest",
        "owner",
        "text",
    )
    spans = _RepeatSearch(
        PrefixFreeParser(length), _SHARDS_PER_BLOCK * block_count, frequent
    ).spans(blocks.repartition("block"))

    repeats_by_digest = materialize(spans.join(duplicates, "digest", "full"))
    joined = look_up(pack_columns(docs, **keys), repeats_by_digest, "digest", "left")
    full_span = F.array(F.struct(F.lit(0), "n_bytes")).cast(_SPANS_TYPE)
    doc_spans = F.when(F.col("owner") > F.col("first_owner"), full_span).otherwise(
        F.coalesce("spans", F.array())
    )
    return unpack_columns(joined.withColumn("spans", doc_spans), "n_bytes", "spans")


def remove_repeats(docs_with_spans: DataFrame) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, and add the remaining raw bytes as ``kept``.

    A span may end mid-character. ``kept`` retains the partial character, while ``text`` drops it to stay valid UTF-8.
    """

    def remove_spans(chunk: pa.RecordBatch) -> Columns:
        kept_bytes, texts = [], []
        for content, spans in zip(
            chunk["text"].cast(pa.binary()).to_pylist(), chunk["spans"].to_pylist()
        ):
            starts, ends = [0, *(span["end"] for span in spans)], [
                *(span["start"] for span in spans),
                None,
            ]
            segments = [(content or b"")[start:end] for start, end in zip(starts, ends)]
            kept_bytes.append(b"".join(segments))
            texts.append(
                "".join(segment.decode(errors="ignore") for segment in segments)
            )
        return {"kept": kept_bytes, "text": texts}

    return add_columns(docs_with_spans, remove_spans, "kept binary, text string")


def _deduplicate_texts(
    texts: DataFrame, duplicates: DataFrame, duplicate_count: int
) -> DataFrame:
    """Return the earliest row for each distinct text. If few texts have duplicates, only those are shuffled."""
    if duplicate_count > MAX_BROADCAST_ROWS:
        return first_per_key(texts, ["digest"], ["owner"])
    unique, repeated = (
        texts.join(F.broadcast(duplicates), "digest", how)
        for how in ("left_anti", "left_semi")
    )
    return unique.unionByName(first_per_key(repeated, ["digest"], ["owner"]))


@dataclass(frozen=True)
class _CandidatePhrases:
    """A block's phrases that may be part of a repeat. Equal phrases share a slot, represented by its earliest owner."""

    texts: TextBatch
    phrases: Phrases
    slots: Groups
    earliest_owners: np.ndarray
    shards: np.ndarray


@dataclass(frozen=True)
class _RepeatSearch:
    parsing: PrefixFreeParser
    shard_count: int
    frequent: int

    def spans(self, blocks: DataFrame) -> DataFrame:
        """Return ``spans`` per ``digest`` with repeats. The three steps form one plan, so texts are shuffled once."""
        shared = map_groups(
            map_groups(blocks, "block", self._tally_triggers),
            "address",
            self._shared_triggers,
        )
        matches = map_groups(
            cogroup_packets(shared, blocks, "block", self._send_phrases),
            "address",
            self._sort_shard,
        )
        responses = union_all(
            [shared, matches.withColumnRenamed("records", "verdicts")]
        )
        return cogroup_packets(
            responses,
            blocks,
            "block",
            self._merge_windows,
            f"digest binary, spans {_SPANS_TYPE}",
        )

    def _labels(self, triggers: np.ndarray) -> np.ndarray:
        """Pack each trigger's shard into the high 32 bits and its hash tag, with count bits zeroed, into the low 32."""
        shards = (triggers >> np.uint64(32)).astype(np.int64) % self.shard_count
        return shards << 32 | triggers.astype(_COUNT_DTYPE) & ~np.uint32(_COUNT_BITS)

    def _tally_triggers(self, block: int, docs: pa.Table) -> Columns:
        labels, counts = np.unique(
            self._labels(self.parsing.parse(TextBatch(docs["text"])).trigger),
            return_counts=True,
        )
        log_counts = np.log2(counts).astype(np.int64).clip(max=_COUNT_BITS)
        return pack((labels | log_counts).astype(_COUNT_DTYPE), labels >> 32, block)

    def _shared_triggers(self, shard: int, packets: pa.Table) -> Columns:
        """Return the hash tags of triggers seen more than once, with the lowest bit set for frequent ones."""
        count_records, blocks = unpack(packets, _COUNT_DTYPE)
        tags = count_records & ~np.uint32(_COUNT_BITS)
        by_trigger = Groups(tags)
        totals = by_trigger.reduce(
            np.add, np.int64(1) << (count_records & _COUNT_BITS)
        )[by_trigger.numbers]
        return pack(
            (tags | (totals > self.frequent))[totals > 1], blocks[totals > 1], shard
        )

    def _candidates(self, docs: pa.Table, responses: pa.Table) -> _CandidatePhrases:
        """Select a block's candidate phrases. Slots are numbered by content, so they do not depend on row order."""
        texts = TextBatch(docs["text"])
        phrases = self.parsing.parse(texts)
        tags, shards = unpack(responses, _COUNT_DTYPE)
        shared_labels = np.append(np.sort(shards << 32 | tags), _MAX_OWNER_ID)
        labels = self._labels(phrases.trigger)
        label_deltas = shared_labels[np.searchsorted(shared_labels, labels)] - labels
        phrases = phrases[label_deltas <= 1]
        is_frequent = label_deltas[label_deltas <= 1] == 1

        frequent_triggers = np.unique(phrases.trigger[is_frequent])
        phrases = self.parsing.split_into_windows(phrases, is_frequent)
        content_hashes = self.parsing.contents(texts, phrases)
        slots = Groups(content_hashes)
        triggers = phrases.trigger[slots.examples]
        shard_keys = np.where(
            np.isin(triggers, frequent_triggers),
            content_hashes[slots.examples],
            triggers,
        )
        earliest_owners = slots.reduce(
            np.minimum, docs["owner"].to_numpy()[phrases.row]
        )
        return _CandidatePhrases(
            texts, phrases, slots, earliest_owners, self._labels(shard_keys) >> 32
        )

    def _send_phrases(self, block: int, docs: pa.Table, responses: pa.Table) -> Columns:
        candidates = self._candidates(docs, responses)
        entries = self.parsing.entries(
            candidates.texts,
            candidates.phrases[candidates.slots.examples],
            candidates.earliest_owners,
        )
        return pack(entries, candidates.shards, block)

    def _sort_shard(self, shard: int, packets: pa.Table) -> Columns:
        """Return each entry's repeated byte range. Its windows all overlap the trigger, so the range is contiguous."""
        entries, blocks = unpack(packets, self.parsing.entry)
        entry_indices, lead_bytes = self.parsing.repeated_windows(entries)
        by_entry = Groups(entry_indices)
        matched_indices = entry_indices[by_entry.examples]
        matches = np.zeros(len(matched_indices), _MATCH_RESULT_DTYPE)
        matches["slot"] = entries["slot"][matched_indices]
        matches["before"] = by_entry.reduce(np.maximum, lead_bytes)
        matches["after"] = self.parsing.reach - by_entry.reduce(np.minimum, lead_bytes)
        return pack(matches, blocks[matched_indices], shard)

    def _merge_windows(self, _: int, docs: pa.Table, responses: pa.Table) -> Columns:
        candidates = self._candidates(docs, responses)
        phrases = candidates.phrases
        slot_ids = candidates.slots.numbers
        matches, _ = unpack(responses, _MATCH_RESULT_DTYPE, "verdicts")
        slot_extents = np.full((2, len(candidates.earliest_owners)), -1)
        slot_extents[:, matches["slot"]] = matches["before"], matches["after"]
        is_block_duplicate = (
            docs["owner"].to_numpy()[phrases.row] > candidates.earliest_owners[slot_ids]
        )
        before, after = np.where(
            is_block_duplicate,
            [phrases.before, phrases.after],
            slot_extents[:, slot_ids],
        )

        # Put the row index in the high 32 bits so that intervals from different texts are never merged.
        positions = (
            phrases.row << 32 | phrases.start - candidates.texts.offsets[phrases.row]
        )
        is_repeat = before >= 0
        starts, ends = merge_intervals(
            (positions - before)[is_repeat],
            (positions + self.parsing.width + after)[is_repeat],
        )
        rows = starts >> 32
        row_starts = np.flatnonzero(mark_run_starts(rows))
        spans = pa.StructArray.from_arrays(
            [starts - (rows << 32), ends - (rows << 32)], ["start", "end"]
        )
        digests = docs["digest"].combine_chunks().take(rows[row_starts])
        return {
            "digest": digests,
            "spans": to_list_array(spans, np.append(row_starts, len(rows))),
        }
