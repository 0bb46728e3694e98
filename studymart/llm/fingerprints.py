"""Document fingerprints that approximate edit distance (Chakraborty, Goldenberg and Koucký, 2016).

A random walk emits the current character, then stays or advances according to a random bit determined by the step and
that character. All texts share the random bits. An insertion or deletion misaligns two walks, but they eventually
realign and stay aligned, so a small edit distance becomes a small Hamming distance between the emitted strings.

A fingerprint samples those strings. Each sample selects the step of the walk with the lowest random priority, so
sampling is uniform over the whole text and texts of similar length usually select the same step. Samples are grouped
into LSH bands, texts that match in a band become candidate pairs, and candidates are verified by exact edit distance.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studymart.llm.arrays import mix64, lengths_to_offsets
from studymart.llm.edits import to_code_points, edit_distance_column
from studymart.llm.frames import text_or_empty
from studymart.llm.tasks import Columns, add_columns
from studymart.operators.joins import skew_join
from studymart.operators.rows import first_per_key
from studymart.sources.scratch import materialize

# Searches use the larger threshold. Replacing one word in 45 reduces five-word shingle similarity to 80%.
MAX_EDITS = 16
MAX_EDIT_PERCENT = 2.5
# The longest text in a chunk determines the number of steps, so large chunks amortize that cost.
_CHUNK_BYTES = 8 << 20
_RANDOM_BITS_PERIOD = 4093
_MAX_STEPS = 1 << 34
_STEPS_BETWEEN_SWEEPS = 64


@dataclass(frozen=True)
class EditEmbedding:
    """CGK embedding that takes ``samples`` bytes from each of ``walks`` walks, in LSH bands of ``band_size`` bytes."""

    walks: int = 4
    samples: int = 32
    band_size: int = 8
    seed: int = 0

    @property
    def size(self) -> int:
        return self.walks * self.samples

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the fraction of matching fingerprint samples: 1 for identical texts, near 0 for unrelated ones."""
        positions = F.sequence(F.lit(1), F.lit(self.size))
        matches = F.filter(
            positions,
            lambda pos: F.substring(left, pos, 1) == F.substring(right, pos, 1),
        )
        return F.size(matches) / self.size

    def bands(self, fingerprint: Column) -> Column:
        starts = range(1, self.size + 1, self.band_size)
        return F.array(
            *(
                F.xxhash64(
                    F.lit(start), F.substring(fingerprint, start, self.band_size)
                )
                for start in starts
            )
        )

    def verified_edits(
        self, left: tuple[Column, Column], right: tuple[Column, Column]
    ) -> Column:
        """Return the unbounded edit distance for two ``(text, fingerprint)`` pairs, or null if no band matches."""
        is_candidate = F.arrays_overlap(self.bands(left[1]), self.bands(right[1]))
        return edit_distance_column(
            F.when(is_candidate, left[0]), F.when(is_candidate, right[0])
        )

    def fingerprints(self, texts: pa.Array) -> np.ndarray:
        """Return one row of fingerprint bytes per text. Each step is vectorized across all walks and texts."""
        encoded_texts = [_encode_symbols(text.as_py() or "") for text in texts]
        offsets = lengths_to_offsets([len(symbols) for symbols in encoded_texts])
        symbols = np.concatenate([*encoded_texts, np.zeros(1, np.uint8)])
        fingerprints = np.zeros((len(texts), self.size), np.uint8)

        rows = np.arange(len(texts))
        positions = np.tile(offsets[:-1], (self.walks, 1))
        random_bits = list(self._coins)
        schedule = self._draws
        walk_offsets = 256 * np.arange(self.walks)[:, None]
        step = 0
        while len(rows):
            # A walk past the end of its text keeps advancing, with its output ignored, until a sweep prunes it.
            emitted = symbols.take(positions, mode="clip")
            for sample, salt in schedule.get(step, ()):
                walk = sample // self.samples
                is_active = positions[walk] < offsets[rows + 1]
                fingerprints[rows[is_active], sample] = emitted[walk, is_active] ^ salt
            positions += random_bits[step % _RANDOM_BITS_PERIOD].take(
                walk_offsets + emitted
            )
            step += 1
            if step % _STEPS_BETWEEN_SWEEPS == 0:
                has_active_walk = (positions < offsets[rows + 1]).any(axis=0)
                rows = rows[has_active_walk]
                positions = positions.compress(has_active_walk, axis=1)
        return fingerprints

    def _random(self, stream: int, count: int) -> np.ndarray:
        """Generate pseudorandom values. Fingerprints are persisted, so they must not depend on NumPy's RNG version."""
        return mix64(
            mix64(np.array([2 * self.seed + stream + 1])) + mix64(np.arange(count))
        )

    @cached_property
    def _coins(self) -> np.ndarray:
        bits = np.unpackbits(
            self._random(0, _RANDOM_BITS_PERIOD * self.walks * 4)
            .astype("<u8")
            .view(np.uint8)
        )
        return bits.reshape(_RANDOM_BITS_PERIOD, -1)

    @cached_property
    def _draws(self) -> dict[int, list[tuple[int, int]]]:
        """Map each step to the samples for which it has the lowest priority so far, each with a salt byte for the step.

        If the last such step was the ``n``-th, the next is ``n`` divided by a uniform draw, as in reservoir sampling.
        """
        schedule = {}
        random_values = iter(self._random(1, 64 * self.size).tolist())
        for sample in range(self.size):
            step = 0
            while step < _MAX_STEPS:
                random_value = next(random_values)
                schedule.setdefault(step, []).append((sample, random_value & 0xFF))
                step = ((step + 1) << 64) // (random_value + 1)
        return schedule


def add_fingerprints(
    docs: DataFrame,
    columns: Mapping[str, str] | None = None,
    embedding: EditEmbedding = EditEmbedding(),
) -> DataFrame:
    """Add the binary ``fingerprint`` of ``text``. ``columns`` optionally maps other text columns to output names.

    A fingerprint depends only on the full text, so identical texts and duplicate rows get identical fingerprints. A
    null or empty text has an all-zero fingerprint.
    """
    columns = dict(columns or {"text": "fingerprint"})

    def fingerprint_chunk(chunk: pa.RecordBatch) -> Columns:
        texts = (
            pa.chunked_array([chunk[name] for name in columns])
            .dictionary_encode("encode")
            .combine_chunks()
        )
        fingerprints = pa.array(
            [row.tobytes() for row in embedding.fingerprints(texts.dictionary)]
        ).take(texts.indices)
        return {
            name: fingerprints.slice(i * len(chunk), len(chunk))
            for i, name in enumerate(columns.values())
        }

    schema = ", ".join(f"{name} binary" for name in columns.values())
    return add_columns(
        docs, fingerprint_chunk, schema, next(iter(columns)), _CHUNK_BYTES
    )


def find_edited_copies(
    queries: DataFrame,
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    embedding: EditEmbedding = EditEmbedding(),
    max_percent: float = MAX_EDIT_PERCENT,
) -> DataFrame:
    """Find near-duplicates of each query in ``docs``, returning ``query_id``, ``doc_id`` and ``edits``.

    The edit distance threshold is the larger of ``max_edits`` and ``max_percent`` of the longer text's length.

    Every pair that shares a band is verified, once per pair of distinct texts, so there are no false positives. A false
    negative occurs only if no band matches, which is more likely with more edits. Null texts are treated as empty and
    match each other.
    """
    query_ids, query_texts, query_bands = _build_lsh_index(queries, "query", embedding)
    doc_ids, doc_texts, doc_bands = _build_lsh_index(docs, "doc", embedding)
    relative_threshold = (
        F.greatest("query_length", "doc_length").cast("double") * max_percent / 100
    )
    threshold = F.greatest(relative_threshold.cast("int"), F.lit(max_edits))
    collisions = skew_join(doc_bands, query_bands, "band").filter(
        F.expr("abs(query_length - doc_length)") <= threshold
    )
    candidates = skew_join(
        collisions.select("query", "doc", threshold.alias("budget")).distinct(),
        query_texts,
        "query",
    )
    edits = F.expr("levenshtein(query_text, doc_text, budget) AS edits")
    verified = materialize(
        skew_join(candidates, doc_texts, "doc").select("query", "doc", edits)
    ).filter("edits >= 0")
    return skew_join(skew_join(verified, query_ids, "query"), doc_ids, "doc").select(
        "query_id", "doc_id", "edits"
    )


def _build_lsh_index(
    docs: DataFrame, side: str, embedding: EditEmbedding
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the row ids, distinct texts and LSH bands, each keyed by text digest in the column named by ``side``."""
    keyed = docs.select(
        F.sha2(text_or_empty(), 256).alias("digest"),
        "doc_id",
        text_or_empty().alias("text"),
    )
    deduplicated = materialize(
        add_fingerprints(
            first_per_key(keyed, ["digest"], ["doc_id"]), embedding=embedding
        )
    )
    bands = deduplicated.select(
        "digest", F.length("text"), F.explode(embedding.bands(F.col("fingerprint")))
    )
    return (
        keyed.select("digest", "doc_id").toDF(side, f"{side}_id"),
        deduplicated.select("digest", "text").toDF(side, f"{side}_text"),
        bands.toDF(side, f"{side}_length", "band"),
    )


def _encode_symbols(text: str) -> np.ndarray:
    """Encode each character as one byte, preserving ASCII and hashing other characters into 0x80-0xFF."""
    code_points = to_code_points(text)
    symbols = code_points.astype(np.uint8)
    non_ascii = np.flatnonzero(code_points >= 0x80)
    symbols[non_ascii] = mix64(code_points[non_ascii]).astype(np.uint8) | 0x80
    return symbols
