"""Build word shingle sets and assign them to top-level regions such that any two similar sets share a region.

Unrelated documents are all at Jaccard distance 1 from each other, so distances to a few pivot documents cannot
partition a whole corpus. The top level therefore partitions by individual shingles, rarest first. A set lies in the
Voronoi cell of its first shingle, and would have to lose ``k`` shingles to fall into that of its ``k + 1``-th. It thus
borders one cell for each shingle that a similar set may lack, and two similar sets always share a cell; this is prefix
filtering. A shingle's pivot is the set with the smallest key that contains it. Cells with the same pivot form a region,
so each set belongs to only a few regions.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studymart.llm.arrays import (
    GOLDEN_GAMMA,
    Groups,
    TextBatch,
    hash_windows,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from studymart.llm.packets import PACKET_SCHEMA, map_groups, pack, unpack
from studymart.llm.tasks import Columns, iter_chunks, map_batches
from studymart.operators.joins import skew_join
from studymart.sources.scratch import materialize

_PROBES_PER_BUCKET = 1 << 20
_PROBE_DTYPE = np.dtype([("tag", "<u4"), ("key", "<i8")])
_COUNT_DTYPE = np.dtype([("key", "<i8"), ("count", "<u4")])
_MULTIPLE_OWNERS = 0


class ShingleSets:
    """The distinct shingles of each text in a batch as 64-bit hashes, with a ``key`` that fingerprints each set."""

    def __init__(self, column: pa.Array, width: int):
        texts = TextBatch(pc.ascii_lower(column))
        words = texts.runs()
        word_hashes = texts.hash(words.starts, words.ends)
        starts, window_hashes = hash_windows(word_hashes, words.rows, width)
        rows = [words.rows[starts]]
        shingles = [window_hashes]
        for word_count in range(1, width):
            short_rows = np.flatnonzero(words.counts == word_count)
            word_indices = concat_ranges(
                words.offsets[short_rows], words.counts[short_rows]
            )
            rows.append(short_rows)
            shingles.append(
                hash_windows(
                    word_hashes[word_indices], words.rows[word_indices], word_count
                )[1]
            )

        rows = np.concatenate(rows)
        shingles = np.concatenate(shingles)
        distinct_indices = np.sort(
            Groups(shingles + rows.astype(np.uint64) * GOLDEN_GAMMA).examples
        )
        distinct_indices = distinct_indices[
            np.argsort(rows[distinct_indices], kind="stable")
        ]
        self.rows = rows[distinct_indices]
        self.shingles = shingles[distinct_indices].view(np.int64)
        self.sizes = np.bincount(self.rows, minlength=len(texts))
        self.keys = np.diff(
            lengths_to_offsets(self.shingles)[lengths_to_offsets(self.sizes)]
        )


@dataclass(frozen=True)
class Shingler:
    """Builds shingles of ``width`` words for a search with a Jaccard similarity threshold of ``min_percent``."""

    width: int
    min_percent: int

    def __post_init__(self):
        if self.width < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the similarity must be above 0 and at most 100"
            )

    @property
    def _probed_per_mille(self) -> int:
        """Per-mille share of the hash range sampled for frequency counts: just over twice the share a match may lack.

        Any consistent shingle ordering keeps the result exact. Ordering the sampled slice first avoids most of the
        counting.
        """
        return 22 * max(100 - self.min_percent, 1)

    def _spare(self) -> Column:
        """Return the maximum number of a set's shingles that can be missing from a similar set."""
        return F.expr(f"size * {100 - self.min_percent} div 100")

    def describe(self, docs: DataFrame, with_shingles: bool = False) -> DataFrame:
        """Shingle each ``text`` and return ``doc_id``, ``row``, and the shingle set's ``key`` and ``size``."""

        def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for chunk in iter_chunks(batches, "text"):
                sets = ShingleSets(chunk["text"], self.width)
                yield {
                    "doc_id": chunk["doc_id"],
                    "row": chunk["row"],
                    "key": sets.keys,
                    "size": sets.sizes,
                    "shingles": to_list_array(
                        sets.shingles, lengths_to_offsets(sets.sizes)
                    ),
                }

        schema = "doc_id long, row long, key long, size long"
        return map_batches(
            docs,
            compute_shingles,
            f"{schema}, shingles array<long>" if with_shingles else schema,
        )

    def without_loners(self, sets: DataFrame, docs: DataFrame) -> DataFrame:
        """Filter out the ``sets`` of ``docs`` that have too many unshared shingles to be similar to any other set."""
        shingle_count = sets.agg(F.sum("size")).first()[0] or 0
        bucket_count = np.uint64(
            shingle_count
            * min(self._probed_per_mille, 1000)
            // 1000
            // _PROBES_PER_BUCKET
            + 1
        )

        def emit_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for chunk in iter_chunks(batches, "text"):
                chunk_sets = ShingleSets(chunk["text"], self.width)
                is_probed = chunk_sets.shingles % 1000 < self._probed_per_mille
                indices, keys = _find_unique_owners(
                    chunk_sets.shingles[is_probed],
                    chunk_sets.keys[chunk_sets.rows[is_probed]],
                )
                hashes = mix64(chunk_sets.shingles[is_probed][indices])
                probes = np.rec.fromarrays(
                    [hashes.astype(np.uint32), keys], dtype=_PROBE_DTYPE
                )
                yield pack(probes, (hashes >> np.uint64(32)) % bucket_count)

        def count_unshared(_: int, packets: pa.Table) -> Columns:
            probes, _ = unpack(packets, _PROBE_DTYPE)
            _, owners = _find_unique_owners(probes["tag"], probes["key"])
            keys, counts = np.unique(
                owners[owners != _MULTIPLE_OWNERS], return_counts=True
            )
            return pack(
                np.rec.fromarrays([keys, counts], dtype=_COUNT_DTYPE),
                mix64(keys) % bucket_count,
            )

        def sum_counts(_: int, packets: pa.Table) -> Columns:
            counts, _ = unpack(packets, _COUNT_DTYPE)
            by_key = Groups(counts["key"])
            return {
                "key": counts["key"][by_key.examples],
                "own": by_key.reduce(np.add, counts["count"]),
            }

        partial_counts = map_groups(
            map_batches(docs.select("text"), emit_probes, PACKET_SCHEMA),
            "address",
            count_unshared,
        )
        with_counts = sets.join(
            map_groups(partial_counts, "address", sum_counts, "key long, own long"),
            "key",
            "left",
        )
        return with_counts.filter(F.coalesce("own", F.lit(0)) <= self._spare()).drop(
            "own"
        )

    def regions(self, sets: DataFrame) -> DataFrame:
        """Given ``key``, ``size`` and ``shingles``, return a row per ``key`` and ``region`` with its ``earlier`` ones.

        Regions are ordered by descending size. A pair is assigned to the first region it shares, so a region is
        dropped if all its sets have the same other region as their first.
        """
        members = materialize(
            self._with_company(materialize(self._reached_regions(sets)))
        )
        key_window = Window.partitionBy("key").orderBy(F.desc("members"), "region")
        preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
        assignments = members.select(
            "key",
            "region",
            F.collect_list("region").over(preceding_window).alias("earlier"),
        )
        first_region = F.expr("nvl(get(earlier, 0), region)")
        is_needed = (F.min(first_region) != F.max(first_region)) | (
            F.min(first_region) == F.col("region")
        )
        return skew_join(
            assignments,
            assignments.groupBy("region")
            .agg(is_needed.alias("needed"))
            .filter("needed"),
            "region",
            "semi",
        )

    def _with_company(self, members: DataFrame) -> DataFrame:
        """Drop a set from regions that have no other set of similar size, and count each region's ``members``."""
        band_width = math.log(100 / self.min_percent) + 1e-6
        banded = members.withColumn("band", F.floor(F.log("size") / band_width))
        by_region = Window.partitionBy("region")
        bands = banded.groupBy("region", "band").count()
        bands = bands.withColumn(
            "close", F.sum("count").over(by_region.orderBy("band").rangeBetween(-1, 1))
        )
        candidate_bands = bands.filter("close > 1").select(
            "region", "band", F.sum("count").over(by_region).alias("members")
        )
        return skew_join(banded, candidate_bands, ["region", "band"]).select(
            "key", "region", "members"
        )

    def _reached_regions(self, sets: DataFrame) -> DataFrame:
        def is_in_slice(shingle: Column) -> Column:
            return F.pmod(shingle, F.lit(1000)) < self._probed_per_mille

        sliced = sets.withColumns(
            {"spare": self._spare(), "slice": F.filter("shingles", is_in_slice)}
        )
        probes = sliced.selectExpr(
            "key",
            "size",
            "explode(if(size(slice) > spare, slice, shingles)) AS shingle",
        )
        frequencies = probes.groupBy("shingle").agg(
            F.count("*").alias("holders"), F.min("key").alias("region")
        )
        with_counts = skew_join(probes, frequencies, "shingle").withColumn(
            "outside_slice", ~is_in_slice(F.col("shingle"))
        )
        # Sort the slice first so that the ordering is consistent whether a set probes only the slice or all shingles.
        sort_keys = ("outside_slice", "holders", "region")
        # Shingles that tie on all three sort keys are adjacent and map to the same region, so they can share a row.
        ties = with_counts.groupBy("key", "size", *sort_keys).count()
        rarer_count = F.sum("count").over(
            Window.partitionBy("key").orderBy(*sort_keys)
        ) - F.col("count")
        prefixes = ties.withColumn("rarer", rarer_count).filter(
            F.col("rarer") <= self._spare()
        )
        return prefixes.select("key", "size", "region").distinct()


def _find_unique_owners(
    shingles: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct shingle, ascending, and the key of its only set or else ``_MULTIPLE_OWNERS``."""
    groups = Groups(shingles)
    min_keys = groups.reduce(np.minimum, keys)
    owners = np.where(
        min_keys == groups.reduce(np.maximum, keys), min_keys, _MULTIPLE_OWNERS
    )
    order = np.argsort(groups.examples)
    return groups.examples[order], owners[order]
