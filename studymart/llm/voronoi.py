"""An exact similarity join in the metric space of sets under Jaccard distance (Jacox and Samet, 2008).

A region is a partition holding *residents* (the query sets) and *candidates* (a superset of their matches). It is split
by assigning each resident to its nearest pivot. By the triangle inequality, a set within radius ``r`` of that resident
is at most ``2 * r`` further from this pivot than from its own nearest, so candidates are replicated to every pivot
within that window. Every set remains resident in one region, so each of its matches is found exactly once.

Regions are split with Spark joins until they fit in a task, then recursively within the task. Splitting is ineffective
when the sets are roughly equidistant, as in a large cluster of near-duplicates. In that case each set is encoded as its
symmetric difference from the cluster centre, which preserves distances. Sets near the centre are linked by the triangle
inequality without being compared, and the remaining comparisons are partitioned into tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studymart.llm.arrays import (
    Groups,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from studymart.llm.packets import map_groups
from studymart.llm.tasks import Columns
from studymart.operators.joins import skew_join
from studymart.operators.rows import top_per_key, union_all
from studymart.sources.scratch import materialize

NUM_PIVOTS = 8
MAX_SETS_PER_TASK = 2048
MAX_SHINGLES_PER_TASK = 1 << 20

# Split a region only if at most this fraction of its pairs remains to be compared.
_MAX_REMAINING_PAIR_RATIO = 0.6
# Widen windows by this much, so rounding errors can add a redundant candidate but never drop a match.
_ROUNDING_TOLERANCE = 1e-9
_LEAF_PAIRS = 64
_MATRIX_ROWS, _MATRIX_COLUMNS = 512, 4096
_SIDES = ("resident", "candidate")
_SET_COLUMNS = ("key", "size", "weight", "earlier", "shingles")


@dataclass(frozen=True)
class MetricJoin:
    """Links sets whose Jaccard similarity is at least ``min_percent`` percent.

    If ``count_links`` is false, cluster members already known to be connected are not compared with each other,
    even if it is unknown whether they are linked directly.
    """

    min_percent: int
    count_links: bool = True
    task_sets: int = MAX_SETS_PER_TASK
    task_shingles: int = MAX_SHINGLES_PER_TASK

    @property
    def radius(self) -> float:
        return 1 - self.min_percent / 100 + _ROUNDING_TOLERANCE

    def links(self, sets: DataFrame) -> DataFrame:
        """Return edges spanning the linked sets in rows of ``region``, ``key``, ``size``, ``weight`` and ``shingles``.

        A set may appear in several regions, each row listing its ``earlier`` ones, and a pair is counted only in its
        first shared region. Each edge joins a ``source`` to a ``target`` in the same connected component. Summing
        ``links`` over a source's edges gives the total weight of the sets it is directly linked to.
        """
        rows = materialize(sets.withColumn("resident", F.lit(True)))
        task_regions = []
        edges = []
        while not (oversized := materialize(self._crowded(rows))).isEmpty():
            task_regions.append(
                skew_join(rows, oversized, "region", "left_anti").withColumn(
                    "candidate", F.lit(True)
                )
            )
            rows = skew_join(rows, oversized, "region", "left_semi")
            pivots = materialize(_sample_pivots(rows))
            assignments = materialize(self._moves(rows, pivots))
            to_split = materialize(_select_regions_to_split(assignments, oversized))

            core_edges, unresolved = self._settle(
                _diff_from_centres(
                    skew_join(rows, to_split, "region", "left_anti"), pivots
                )
            )
            task_regions.append(self._tiles(unresolved))
            edges.append(core_edges)
            assigned = rows.drop("resident").join(
                skew_join(assignments, to_split, "region", "left_semi"),
                ["region", "key"],
            )
            rows = materialize(
                assigned.withColumn("region", F.xxhash64("region", "pivot")).drop(
                    "pivot"
                )
            )

        regions = union_all([*task_regions, rows.withColumn("candidate", F.lit(True))])
        schema = "source long, target long, links long"
        return union_all(
            [
                map_groups(
                    regions,
                    "region",
                    lambda _, sets: _Region(sets, self).edges(),
                    schema,
                ),
                *edges,
            ]
        )

    def _load(self, condition: Column) -> Column:
        """Return the number of tasks needed for a group's rows that match ``condition``."""
        shingle_count = F.sum(F.when(condition, F.size("shingles")).otherwise(0))
        task_count = F.ceil(
            F.greatest(
                F.count_if(condition) / self.task_sets,
                shingle_count / self.task_shingles,
            )
        )
        return F.least(task_count, F.count_if(condition))

    def _crowded(self, rows: DataFrame) -> DataFrame:
        loads = rows.groupBy("region").agg(
            self._load(F.lit(True)).alias("load"), _pair_count().alias("pairs")
        )
        return loads.filter("load > 1").drop("load")

    def _moves(self, rows: DataFrame, pivots: DataFrame) -> DataFrame:
        """Assign each set to the pivots within its window, flagging where it is a ``resident``."""
        intersection_size = F.size(F.array_intersect("shingles", "pivot_shingles"))
        overlaps = skew_join(rows, pivots, "region").withColumn(
            "common", intersection_size
        )
        by_distance = Window.partitionBy("region", "key").orderBy("distance", "pivot")
        distances = overlaps.withColumn(
            "distance", F.expr("1 - common / (size + pivot_size - common)")
        ).withColumns(
            {
                "excess": F.col("distance") - F.first("distance").over(by_distance),
                "resident": F.col("resident") & (F.row_number().over(by_distance) == 1),
            }
        )
        return distances.filter(F.col("excess") <= 2 * self.radius).select(
            "region", "key", "pivot", "resident"
        )

    def _settle(self, clusters: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return edges for each cluster's core sets, and regions covering the pairs that still need comparing.

        Sets within half the radius of the centre form a clique. If only connectivity is needed, it is enough that a
        set's distance and that of the most central set sum to at most the radius.
        """
        safe_radius = self.radius - 2 * _ROUNDING_TOLERANCE
        in_clique = (2 * F.col("distance") <= safe_radius) & (F.size("earlier") == 0)
        summaries = clusters.groupBy("region").agg(
            F.min(F.struct("distance", "key")).alias("anchor"),
            F.sum(F.when(in_clique, F.col("weight"))).alias("total"),
        )
        near_anchor = F.col("distance") + F.col("anchor.distance") <= safe_radius
        rows = skew_join(clusters, summaries, "region")
        is_core = in_clique if self.count_links else near_anchor

        def build_subregion(
            name: str, is_resident: Column, is_candidate: Column
        ) -> DataFrame:
            region = F.xxhash64("region", F.lit(name)).alias("region")
            return rows.select(
                region,
                *_SET_COLUMNS,
                is_resident.alias("resident"),
                is_candidate.alias("candidate"),
            )

        is_counted = F.col("resident") & F.lit(self.count_links)
        links = F.when(is_counted, F.col("total") - F.col("weight")).otherwise(0)
        core_edges = (
            rows.filter(is_core)
            .select("key", "anchor.key", links)
            .toDF("source", "target", "links")
        )
        if not self.count_links:
            return core_edges, build_subregion("outer", ~is_core, F.lit(True))
        return core_edges, build_subregion(
            "outer", is_counted & ~is_core, F.lit(True)
        ).union(build_subregion("core", is_counted & is_core, ~is_core))

    def _tiles(self, rows: DataFrame) -> DataFrame:
        """Split regions into tiles, one for each combination of resident slice and candidate slice."""
        loads = rows.groupBy("region").agg(
            *(self._load(F.col(side)).alias(f"{side}_slices") for side in _SIDES)
        )
        sliced = skew_join(
            rows,
            materialize(loads).filter("resident_slices > 0 AND candidate_slices > 0"),
            "region",
        )

        def assign_tiles(side: str, other_side: str) -> DataFrame:
            replicated = sliced.filter(side).selectExpr(
                "*",
                f"pmod(xxhash64(key), {side}_slices) AS {side}_slice",
                f"explode(sequence(0L, {other_side}_slices - 1)) AS {other_side}_slice",
            )
            tile = F.xxhash64("region", "resident_slice", "candidate_slice").alias(
                "region"
            )
            return replicated.select(
                tile,
                *_SET_COLUMNS,
                F.lit(True).alias(side),
                F.lit(False).alias(other_side),
            )

        return assign_tiles(*_SIDES).unionByName(assign_tiles(*reversed(_SIDES)))


def _meets_jaccard_threshold(size_sums, diff_sizes, min_percent: int):
    """Check the threshold in integer arithmetic, from two sets' summed sizes and their symmetric difference size."""
    return 100 * (size_sums - diff_sizes) >= min_percent * (size_sums + diff_sizes)


def _pair_count() -> Column:
    return F.count_if("resident").cast("double") * F.count("*")


def _sample_pivots(rows: DataFrame) -> DataFrame:
    sampled = top_per_key(
        rows.filter("resident"),
        ["region"],
        [F.xxhash64("region", "key"), "key"],
        NUM_PIVOTS,
    )
    return sampled.selectExpr(
        "region", "key AS pivot", "size AS pivot_size", "shingles AS pivot_shingles"
    )


def _diff_from_centres(rows: DataFrame, pivots: DataFrame) -> DataFrame:
    """Replace each set with its symmetric difference from the region's centre, and add its ``distance`` to it.

    The centre consists of the shingles found in a majority of the pivots.
    """
    pivots_with_count = pivots.withColumn(
        "voters", F.count("*").over(Window.partitionBy("region"))
    )
    pivot_shingles = pivots_with_count.select(
        "region", "voters", F.explode("pivot_shingles").alias("shingle")
    )
    shingle_counts = pivot_shingles.groupBy(pivot_shingles.columns).count()
    centres = shingle_counts.groupBy("region").agg(
        F.expr("collect_list(if(2 * count > voters, shingle, NULL)) AS centre")
    )
    symmetric_diff = F.expr(
        "array_except(shingles, centre) || array_except(centre, shingles)"
    )
    diffs = skew_join(rows, centres, "region").withColumn("shingles", symmetric_diff)
    distance = F.expr("2 * size(shingles) / (size + size(centre) + size(shingles))")
    return materialize(diffs.withColumn("distance", distance).drop("centre"))


def _select_regions_to_split(assignments: DataFrame, oversized: DataFrame) -> DataFrame:
    pairs_per_pivot = assignments.groupBy("region", "pivot").agg(
        _pair_count().alias("part_pairs")
    )
    remaining_pairs = pairs_per_pivot.groupBy("region").agg(
        F.sum("part_pairs").alias("pairs_left")
    )
    return (
        remaining_pairs.join(oversized, "region")
        .filter(F.col("pairs_left") <= _MAX_REMAINING_PAIR_RATIO * F.col("pairs"))
        .select("region")
    )


class _Region:
    """In-memory similarity join over the sets of one region, run within a single task."""

    def __init__(self, sets: pa.Table, join: MetricJoin):
        self._join = join
        self._keys, self._sizes, self._weights = (
            sets[name].to_numpy() for name in ("key", "size", "weight")
        )
        self._sides = tuple(np.flatnonzero(sets[name].to_numpy()) for name in _SIDES)
        self._shingles = _OverlapIndex(sets["shingles"])
        self._earlier_regions = _OverlapIndex(sets["earlier"])

    def edges(self) -> Columns:
        links = np.zeros(len(self._keys), np.int64)
        roots = np.arange(len(self._keys))
        for residents, candidates in self._leaves(*self._sides):
            size_sums = self._sizes[residents, None] + self._sizes[candidates]
            is_linked = _meets_jaccard_threshold(
                size_sums,
                self._differences(residents, candidates),
                self._join.min_percent,
            )
            is_linked &= self._keys[residents, None] != self._keys[candidates]
            is_linked &= self._earlier_regions.between(residents, candidates) == 0
            links[residents] += is_linked @ self._weights[candidates]
            left, right = np.nonzero(is_linked)
            _union_components(roots, residents[left], candidates[right])
        sources = np.flatnonzero((links > 0) | (roots != np.arange(len(roots))))
        return {
            "source": self._keys[sources],
            "target": self._keys[roots[sources]],
            "links": links[sources],
        }

    def _leaves(
        self, residents: np.ndarray, candidates: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        pair_count = len(residents) * len(candidates)
        partitions = (
            self._split(residents, candidates) if pair_count > _LEAF_PAIRS else []
        )
        if (
            partitions
            and sum(len(left) * len(right) for left, right in partitions)
            <= _MAX_REMAINING_PAIR_RATIO * pair_count
        ):
            for partition in partitions:
                yield from self._leaves(*partition)
            return
        for row_start in range(0, len(residents), _MATRIX_ROWS):
            for col_start in range(0, len(candidates), _MATRIX_ROWS):
                yield residents[row_start : row_start + _MATRIX_ROWS], candidates[
                    col_start : col_start + _MATRIX_ROWS
                ]

    def _split(
        self, residents: np.ndarray, candidates: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Partition residents by nearest pivot, and select each partition's candidates.

        A candidate must lie both in the window and within the radius of the ball enclosing the pivot's residents.
        """
        pivots = residents[
            np.argsort(mix64(self._keys[residents] ^ len(residents)))[:NUM_PIVOTS]
        ]
        resident_dists = self._distances(pivots, residents)
        candidate_dists = self._distances(pivots, candidates)
        nearest = resident_dists.argmin(axis=0)
        window_bound = candidate_dists.min(axis=0) + 2 * self._join.radius
        partitions = []
        for pivot in np.unique(nearest):
            ball_bound = (
                resident_dists[pivot, nearest == pivot].max() + self._join.radius
            )
            partitions.append(
                (
                    residents[nearest == pivot],
                    candidates[
                        candidate_dists[pivot] <= np.minimum(window_bound, ball_bound)
                    ],
                )
            )
        return partitions

    def _distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        diff_sizes = self._differences(left, right)
        return (
            2 * diff_sizes / (self._sizes[left, None] + self._sizes[right] + diff_sizes)
        )

    def _differences(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the pairwise symmetric difference sizes."""
        lengths = self._shingles.lengths
        return (
            lengths[left, None]
            + lengths[right]
            - 2 * self._shingles.between(left, right)
        )


class _OverlapIndex:
    """Index of integer sets. Elements found in only one set are dropped, since they cannot be in an overlap."""

    def __init__(self, column: pa.ChunkedArray):
        lists = column.combine_chunks()
        self.lengths = np.diff(lists.offsets.to_numpy())
        elements = Groups(lists.flatten().to_numpy())
        is_shared = elements.sizes[elements.numbers] > 1
        self._elements = elements.numbers[is_shared]
        self._element_count = len(elements.sizes)
        self._counts = np.bincount(
            lengths_to_segment_ids(self.lengths)[is_shared], minlength=len(lists)
        )
        self._starts = lengths_to_offsets(self._counts)[:-1]

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute pairwise intersection sizes by multiplying the two sides' incidence matrices."""
        sides = [self._memberships(left), self._memberships(right)]
        in_both = np.logical_and(
            *(
                np.bincount(elements, minlength=self._element_count)
                for _, elements in sides
            )
        )
        columns = np.cumsum(in_both) - 1
        width = in_both.sum()
        coords = [
            (rows[in_both[elements]], columns[elements[in_both[elements]]])
            for rows, elements in sides
        ]
        intersection_sizes = np.zeros((len(left), len(right)), np.int64)
        for start in range(0, width, _MATRIX_COLUMNS):
            span = range(start, min(start + _MATRIX_COLUMNS, width))
            product = (
                _build_incidence_matrix(*coords[0], len(left), span)
                @ _build_incidence_matrix(*coords[1], len(right), span).T
            )
            intersection_sizes += product.astype(np.int64)
        return np.where(left[:, None] == right, self.lengths[right], intersection_sizes)

    def _memberships(self, set_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the set's position in ``set_ids`` and the element ID, for each indexed element of the given sets."""
        return (
            lengths_to_segment_ids(self._counts[set_ids]),
            self._elements[concat_ranges(self._starts[set_ids], self._counts[set_ids])],
        )


def _build_incidence_matrix(
    rows: np.ndarray, columns: np.ndarray, height: int, span: range
) -> np.ndarray:
    matrix = np.zeros((height, len(span)), np.float32)
    in_span = (columns >= span.start) & (columns < span.stop)
    matrix[rows[in_span], columns[in_span] - span.start] = 1
    return matrix


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each edge's endpoints in place, using union-find with full path compression."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
