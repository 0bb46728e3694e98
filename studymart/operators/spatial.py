"""Exact geospatial neighbour searches. Inputs need a ``position`` column from :func:`geo.cartesian_position`.

Points are joined on the cubic cells of a 3D grid. A fixed grid would degenerate into an all-pairs join within a city,
so dense cells are subdivided recursively, and each search visits only the subcells that could still contain one of
its nearest neighbours. This keeps the cost per point roughly constant regardless of local density.
"""

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studymart.functions.geo import arc_km, chord_km, great_circle_km
from studymart.operators.components import with_component
from studymart.operators.joins import skew_join
from studymart.operators.rows import top_per_key, union_all
from studymart.sources.scratch import materialize

MAX_POINTS_PER_CELL = 128

_AXES = "xyz"
_METRE_IN_KM = 0.001
# Bounds are padded by this many kilometres to absorb rounding errors, so subdividing below this size cannot help.
_PRECISION = 1e-9
# Must be a power of two, so that subcells nest exactly inside their parent cell even in floating point.
_SUBCELLS_PER_AXIS = 4

# Minimum and maximum distance from a position to a bounding box along one axis.
_MIN_AXIS_DISTANCE_SQL = "greatest(min_{0} - position.{0}, position.{0} - max_{0}, 0)"
_MAX_AXIS_DISTANCE_SQL = "greatest(position.{0} - min_{0}, max_{0} - position.{0})"


def nearest_neighbours(
    points: DataFrame,
    candidates: DataFrame,
    k: int,
    radius_km: float,
    cell_capacity: int = MAX_POINTS_PER_CELL,
) -> DataFrame:
    """Return the ``k`` nearest candidates per point ``key``, excluding itself: ``place``, ``neighbour``, ``distance_km``.

    Candidates within the radius are ordered by distance in whole metres, then by key. Each distinct position is
    searched once for ``k + 1`` candidates, since one of them may be the point itself.
    """
    chord_radius = chord_km(radius_km) + _METRE_IN_KM
    cell_size = 2 * chord_radius
    top_candidates = top_per_key(candidates, ["position"], ["key"], k + 1)
    targets = top_candidates.selectExpr("key AS neighbour", "position AS target")
    corner_cells = [
        _grid_cell("position", cell_size, offset)
        for offset in product((-chord_radius, chord_radius), repeat=3)
    ]
    probes = (
        points.select("position")
        .distinct()
        .withColumn("search", F.col("position"))
        .withColumn("cube", F.explode(F.array_distinct(F.array(*corner_cells))))
    )
    pairs_in_range = _find_pairs_within_radius(
        probes, materialize(targets), cell_size, k + 1, radius_km, cell_capacity
    )
    nearest = top_per_key(
        pairs_in_range,
        ["position"],
        [_round_to_metres(F.col("distance_km")), "neighbour"],
        k + 1,
    )
    neighbour_lists = nearest.groupBy("position").agg(
        F.expr(
            "sort_array(collect_list(struct(place, neighbour, distance_km))) AS shortlist"
        )
    )
    other_neighbours_sql = f"posexplode(slice(filter(shortlist, entry -> entry.neighbour != key), 1, {k})) AS (index, entry)"
    return (
        skew_join(points, neighbour_lists, "position")
        .selectExpr("key", other_neighbours_sql)
        .selectExpr("key", "index + 1 AS place", "entry.neighbour", "entry.distance_km")
    )


def with_cluster(
    points: DataFrame, radius_km: float, cell_capacity: int = MAX_POINTS_PER_CELL
) -> DataFrame:
    """Add a single-linkage ``cluster`` ID, shared by points connected through hops of at most ``radius_km``.

    Cells are small enough that any two points in one are within the radius, so only cells need to be connected.
    A representative point per cell resolves most adjacent cell pairs. For the rest, it is enough to find each point's
    nearest neighbour in the other cell. ``points`` is read twice.
    """
    chord_radius = chord_km(radius_km)
    cell_size = chord_radius / math.sqrt(3) * (1 - 1e-9)
    positions = materialize(
        points.select("position")
        .distinct()
        .withColumn("home", _grid_cell("position", cell_size))
    )
    targets = positions.selectExpr(
        "xxhash64(position) AS neighbour", "position AS target", "home AS cube"
    )
    cells = targets.groupBy("cube").agg(
        *_bounding_box_aggs(), F.min("target").alias("example")
    )
    # Use only half of the offsets, so that each cell pair is checked in one direction.
    offsets_sql = ", ".join(
        f"array{offset}"
        for offset in product(range(-2, 3), repeat=3)
        if offset > (0, 0, 0)
    )
    adjacent_cell_sql = ", ".join(
        f"home.{axis} + offset[{index}] AS {axis}" for index, axis in enumerate(_AXES)
    )
    adjacent_cells = (
        cells.selectExpr("cube AS home", f"explode(array({offsets_sql})) AS offset")
        .selectExpr("home", f"struct({adjacent_cell_sql}) AS cube")
        .join(cells, "cube")
    )
    candidates = materialize(
        skew_join(positions, adjacent_cells, "home")
        .filter(
            _distance_to_bounds(_MIN_AXIS_DISTANCE_SQL) <= chord_radius + _METRE_IN_KM
        )
        .select(
            "position",
            "home",
            "cube",
            (great_circle_km("position", "example") <= radius_km).alias("settled"),
        )
    )
    confirmed_edges = candidates.filter("settled").select("home", "cube").distinct()
    probes = skew_join(
        candidates, confirmed_edges, ["home", "cube"], "left_anti"
    ).select("position", F.struct("position", "cube").alias("search"), "cube")
    pairs_in_range = _find_pairs_within_radius(
        probes, targets, cell_size, 1, radius_km, cell_capacity
    )
    probed_edges = pairs_in_range.select(
        _grid_cell("position", cell_size), _grid_cell("target", cell_size)
    )
    edges = confirmed_edges.union(probed_edges).toDF("source", "target")
    clustered = with_component(
        points.withColumn("home", _grid_cell("position", cell_size)), "home", edges
    )
    return clustered.drop("home").withColumnRenamed("component", "cluster")


def _find_pairs_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    cell_size: float,
    k: int,
    radius_km: float,
    cell_capacity: int,
) -> DataFrame:
    """Return pairs of a probe ``position`` and a target within the radius, including at least each search's top ``k``.

    A probe row holds a ``search`` ID, its query ``position`` and a ``cube`` to scan. Targets are ranked by distance in
    whole metres, with ties broken by the smallest ``neighbour``.
    """
    pair_dfs = []
    while True:
        targets = targets.withColumn("cube", _grid_cell("target", cell_size))
        dense_cells = (
            targets.groupBy("cube")
            .count()
            .filter(F.col("count") > cell_capacity)
            .select("cube")
        )
        if cell_size < _PRECISION or dense_cells.isEmpty() or probes.isEmpty():
            pair_dfs.append(skew_join(probes, targets, "cube"))
            break
        pair_dfs.append(
            skew_join(
                probes, skew_join(targets, dense_cells, "cube", "left_anti"), "cube"
            )
        )
        targets = materialize(skew_join(targets, dense_cells, "cube", "left_semi"))
        cell_size /= _SUBCELLS_PER_AXIS
        subcell_targets = targets.withColumn("cube", _grid_cell("target", cell_size))
        top_targets = materialize(
            top_per_key(subcell_targets, ["cube"], ["neighbour"], k)
        )
        probes = materialize(
            _route_probes_to_subcells(
                probes,
                targets,
                top_targets.filter(F.col("place") == k),
                cell_size,
                radius_km,
            )
        )
        pair_dfs.append(
            skew_join(
                probes.filter("all_tie").drop("all_tie"),
                top_targets.drop("place"),
                "cube",
            )
        )
        probes = probes.filter("NOT all_tie").drop("all_tie")
    pairs = (
        union_all(pair_dfs)
        .drop("search", "cube")
        .withColumn("distance_km", great_circle_km("position", "target"))
    )
    return pairs.filter(F.col("distance_km") <= radius_km)


def _route_probes_to_subcells(
    probes: DataFrame,
    targets: DataFrame,
    kth_targets: DataFrame,
    subcell_size: float,
    radius_km: float,
) -> DataFrame:
    """Route each probe to the subcells of its cell that could contain one of its top k targets.

    ``kth_targets`` holds the target with the k-th smallest key in each subcell that has at least k targets. If such a
    subcell is entirely within the radius, its farthest corner is an upper bound for the search, with that key as the
    tie-breaker. ``all_tie`` marks subcells whose targets are equidistant in whole metres: only their smallest keys
    matter, so they need no further subdivision.
    """
    subcell = _grid_cell("target", subcell_size).alias("part")
    subcells = targets.groupBy("cube", subcell).agg(
        F.min("neighbour").alias("first"), *_bounding_box_aggs()
    )
    subcells = subcells.join(
        kth_targets.selectExpr("cube AS part", "neighbour AS last"), "part", "left"
    )
    min_distance = F.col("near")
    max_distance = F.col("far")
    with_bounds = skew_join(probes, subcells, "cube").withColumns(
        {
            "near": arc_km(_distance_to_bounds(_MIN_AXIS_DISTANCE_SQL)) - _PRECISION,
            "far": arc_km(_distance_to_bounds(_MAX_AXIS_DISTANCE_SQL)) + _PRECISION,
        }
    )

    def build_sort_key(distance: Column, key_col: str) -> Column:
        return F.struct(
            _round_to_metres(distance).alias("metres"), F.col(key_col).alias("key")
        )

    has_k_in_range = F.isnotnull("last") & (max_distance <= radius_km)
    upper_bound = F.min(
        F.when(has_k_in_range, build_sort_key(max_distance, "last"))
    ).over(Window.partitionBy("search"))
    all_tie = (_round_to_metres(min_distance) == _round_to_metres(max_distance)) & (
        max_distance <= radius_km
    )
    return (
        with_bounds.filter(min_distance <= radius_km)
        .withColumn("proven", upper_bound)
        .filter(
            F.isnull("proven")
            | (build_sort_key(min_distance, "first") <= F.col("proven"))
        )
        .select(
            "position", "search", F.col("part").alias("cube"), all_tie.alias("all_tie")
        )
    )


def _round_to_metres(distance_km: Column) -> Column:
    return F.floor(distance_km * 1000 + 0.5)


def _bounding_box_aggs() -> list[Column]:
    """Return aggregate expressions for the bounding box of a group's targets."""
    return [
        F.expr(f"{bound}(target.{axis}) AS {bound}_{axis}")
        for bound in ("min", "max")
        for axis in _AXES
    ]


def _distance_to_bounds(axis_distance_sql: str) -> Column:
    return F.sqrt(
        F.expr(
            " + ".join(f"pow({axis_distance_sql.format(axis)}, 2)" for axis in _AXES)
        )
    )


def _grid_cell(
    position_col: str, cell_size: float, offset: tuple[float, ...] = (0.0, 0.0, 0.0)
) -> Column:
    index_exprs = (
        f"floor(({position_col}.{axis} + {delta!r}D) / {cell_size!r}D) AS {axis}"
        for axis, delta in zip(_AXES, offset)
    )
    return F.expr(f"struct({', '.join(index_exprs)})")
