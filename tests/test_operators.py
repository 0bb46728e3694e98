"""Compare the distributed operators with brute-force implementations on random inputs, including worst cases."""

import random
import statistics
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise, permutations

import pytest
from pyspark.sql import functions as F

from studymart.functions.geo import cartesian_position
from studymart.operators.baskets import (
    count_cooccurring_items,
    find_cooccurring_pairs,
    top_cooccurring_items,
)
from studymart.operators.components import with_component
from studymart.operators.intervals import find_peak_overlap, count_active_per_step
from studymart.operators.joins import skew_join, anti_join_keys
from studymart.operators.page_rank import page_rank
from studymart.operators.rows import first_per_key
from studymart.operators.sequences import with_previous, with_rank
from studymart.operators.similarity import find_similar_sets, build_fuzzy_match_edges
from studymart.operators.spatial import nearest_neighbours, with_cluster
from studymart.operators.statistics import exact_median
from tests import brute_force
from tests.support import create_df, get_physical_plan, values


@pytest.fixture
def draw():
    return random.Random(7)


class TestJoins:
    def test_skew_join_splits_hot_key_when_plain_join_does_not(self, spark, configure):
        configure(
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            }
        )
        fact_df = spark.range(60_000, numPartitions=8).selectExpr(
            "if(id % 3 = 0, 0, id % 500) key", "xxhash64(id) x"
        )
        versions_df = spark.range(1000).selectExpr("id % 500 AS key", "id AS version")
        dimension_df = first_per_key(versions_df, ["key"], ["version"])
        plain_join_df, skew_join_df = (
            joined_df.groupBy("key").agg(F.max("x"), F.count("version"))
            for joined_df in (
                fact_df.join(dimension_df, "key"),
                skew_join(fact_df, dimension_df, "key"),
            )
        )
        assert values(skew_join_df) == values(plain_join_df)
        assert "skew=true" in get_physical_plan(skew_join_df)
        assert "skew=true" not in get_physical_plan(plain_join_df)

    @pytest.mark.parametrize(("limit", "broadcast"), [(3, True), (2, False)])
    def test_anti_join_broadcasts_keys_only_within_row_limit(
        self, spark, configure, limit, broadcast
    ):
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        unmatched_df = anti_join_keys(
            spark.range(5), spark.range(3), max_broadcast_rows=limit
        )
        assert values(unmatched_df) == [3, 4]
        assert ("Broadcast" in get_physical_plan(unmatched_df)) == broadcast


class TestSequences:
    def test_finds_previous_row_across_blocks(self, spark, draw):
        rows = [
            (key, n, draw.choice([None, "x", "y"]))
            for key in "ab"
            for n in draw.sample(range(-20, 90), 25)
        ]
        input_df = create_df(spark, rows, "key string, number bigint, value string")
        lagged_df = with_previous(input_df, ["key"], "number", ["value"], block_size=4)
        expected = [
            (
                *row[:2],
                *(previous_row[1:] if previous_row[0] == row[0] else (None, None)),
            )
            for previous_row, row in pairwise([(None,), *sorted(rows)])
        ]
        assert (
            values(lagged_df, "key", "number", "previous.number", "previous.value")
            == expected
        )

    def test_ranks_are_consecutive_across_blocks(self, spark, draw):
        rows = sorted(
            (key, draw.randrange(4), number) for key in "ab" for number in range(15)
        )
        ranked_df = with_rank(
            create_df(spark, rows, "key string, block int, number int"),
            ["key"],
            ["block"],
            "number",
        )
        assert values(ranked_df) == [
            (*row, index % 15 + 1) for index, row in enumerate(rows)
        ]


def test_median(spark, draw):
    groups = {size: [draw.randrange(6) for _ in range(size)] for size in range(1, 14)}
    rows = [(key, value) for key, group in groups.items() for value in [*group, None]]
    medians_df = exact_median(
        create_df(spark, rows, "key int, value bigint"), "key", "value"
    )
    assert dict(values(medians_df)) == {
        key: statistics.median(group) for key, group in groups.items()
    }


def test_active_interval_counts_and_peak_overlap(spark, draw):
    rows = [
        (key, start, start + draw.choice([0, 0, 1, 5]))
        for key in "ab"
        for start in draw.choices(range(60), k=20)
    ]
    intervals_df = create_df(spark, rows, "key string, first int, last int")
    active_counts = Counter(
        (key, step) for key, start, end in rows for step in range(start, end + 1)
    )
    actual = values(
        count_active_per_step(intervals_df, "key"), "key", "step", "running"
    )
    assert actual == sorted(
        (*key_and_step, n) for key_and_step, n in active_counts.items()
    )
    for key, count, peak, peak_step in values(find_peak_overlap(intervals_df, "key")):
        assert count == 20
        assert (-peak, peak_step) == min(
            (-n, step)
            for (group_key, step), n in active_counts.items()
            if group_key == key
        )


class TestGraphs:
    def test_connected_components_with_long_chain_hub_and_isolated_nodes(
        self, spark, draw
    ):
        chain_edges = list(pairwise(draw.sample(range(200), 200)))
        hub_edges = [(200, node) for node in range(200, 300)]
        edges = (
            chain_edges
            + hub_edges
            + [(draw.randrange(300, 400), draw.randrange(300, 400)) for _ in range(45)]
        )
        components_df = with_component(
            spark.range(400),
            "id",
            create_df(spark, edges, "source bigint, target bigint"),
        )
        assert components_df.count() == 400
        assert brute_force.group_by_label(
            components_df.collect()
        ) == brute_force.connected_components(range(400), edges)

    @pytest.mark.parametrize("max_direct_targets", [100, 2])
    def test_page_rank_with_dangling_nodes_and_overlapping_sources_and_targets(
        self, spark, draw, max_direct_targets
    ):
        nodes = ["ool", "", *map(str, range(20))]
        rows = [
            (str(group), node, draw.random() < 0.5, draw.random() < 0.5)
            for group, size in enumerate([15, 9, *draw.choices(range(1, 5), k=14)])
            for node in draw.sample(nodes, size)
        ]
        weights = Counter(
            (a[1], b[1])
            for a, b in permutations(rows, 2)
            if a[0] == b[0] and a[2] and b[3]
        )
        members_df = create_df(
            spark,
            rows,
            "group string, node string, is_source boolean, is_target boolean",
        )
        scores_df = page_rank(
            members_df, iterations=11, max_direct_targets=max_direct_targets
        )
        expected = brute_force.page_rank(sorted({row[1] for row in rows}), weights, 11)
        assert len({source for source, _ in weights}) < len(expected)
        assert dict(values(scores_df)) == pytest.approx(expected, rel=1e-12)


class TestBaskets:
    @pytest.fixture
    def baskets(self, draw):
        sizes = [60, 30, 30, *draw.choices(range(1, 6), k=40)]
        return {
            basket_id: set(draw.sample(range(70), size))
            for basket_id, size in enumerate(sizes)
        }

    @staticmethod
    def table(spark, baskets, column="item"):
        rows = [(key, item) for key, items in baskets.items() for item in items]
        return create_df(spark, rows, f"basket int, {column} int")

    def test_cooccurring_pairs(self, spark, baskets):
        pair_counts = Counter(
            pair
            for items in baskets.values()
            for pair in combinations(sorted(items), 2)
        )
        actual = values(
            find_cooccurring_pairs(self.table(spark, baskets)),
            "item_a",
            "item_b",
            "together",
        )
        assert actual == sorted(
            (*pair, count) for pair, count in pair_counts.items() if count >= 2
        )

    def test_ranks_and_counts_cooccurring_items(self, spark, draw, baskets):
        subjects = {
            key: set(draw.sample(range(50), min(len(items), 40)))
            for key, items in baskets.items()
        }
        expected_top, expected_counts = [], {}
        for subject in range(50):
            item_counts = Counter(
                item
                for key, items in baskets.items()
                if subject in subjects[key]
                for item in items
            )
            expected_counts[subject] = len(item_counts)
            top_items = sorted(
                item_counts.items(), key=lambda entry: (-entry[1], entry[0])
            )[:5]
            expected_top += [
                (subject, rank, *entry) for rank, entry in enumerate(top_items, 1)
            ]
        tables = self.table(spark, subjects, "subject"), self.table(spark, baskets)
        for max_direct in (2, 16, 100):
            assert values(top_cooccurring_items(*tables, 5, max_direct)) == expected_top
        assert dict(values(count_cooccurring_items(*tables))) == {
            subject: n for subject, n in expected_counts.items() if n
        }

    def test_identical_baskets_are_ranked_once_for_all_subjects(self, spark):
        baskets_df = spark.range(100_000).selectExpr(
            "id % 2 AS basket", "id div 2 AS item"
        )
        top_items_df = (
            top_cooccurring_items(baskets_df.toDF("basket", "subject"), baskets_df, 2)
            .groupBy("place", "item", "together")
            .count()
        )
        assert values(top_items_df) == [(1, 0, 2, 50_000), (2, 1, 2, 50_000)]


class TestSimilarity:
    def test_pairs_of_identical_sets_are_distributed_across_partitions(self, spark):
        members_df = spark.range(4000).selectExpr("id div 2 AS id", "id % 2 AS member")
        partition_sizes = values(
            find_similar_sets(members_df, Fraction(1))
            .groupBy(F.spark_partition_id())
            .count(),
            "count",
        )
        assert sum(partition_sizes) == 2000 * 1999 // 2
        assert max(partition_sizes) < sum(partition_sizes) / 3

    def test_fuzzy_match_compares_long_strings_without_truncation(self, spark):
        long_text = "ab" * 100_000
        texts_df = create_df(
            spark,
            enumerate([long_text + "x", long_text[1:] + "x", long_text + "yz"]),
            "id int, text string",
        )
        assert set(
            values(
                build_fuzzy_match_edges(texts_df, "id", "text", min_length=5).distinct()
            )
        ) == {(1, 0)}

    @pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
    def test_finds_all_pairs_meeting_jaccard_threshold(self, spark, draw, threshold):
        base_sets = [
            {0, *draw.sample(range(40), size)} for size in (2, 3, 4, 4, 8, 9, 19)
        ]
        sets = [
            draw.choice(base_sets) ^ set(draw.sample(range(40), draw.randrange(3)))
            for _ in range(120)
        ]
        members_df = create_df(
            spark,
            [(key, n) for key, group in enumerate(sets) for n in group],
            "id int, member int",
        )
        expected = [
            (i, j, len(a & b), len(a & b) / len(a | b))
            for (i, a), (j, b) in combinations(enumerate(sets), 2)
            if min(len(a), len(b)) >= 4
            and Fraction(len(a & b), len(a | b)) >= threshold
        ]
        assert values(find_similar_sets(members_df, threshold, min_size=4)) == expected

    def test_fuzzy_match_connects_strings_within_edit_distance_one(self, spark, draw):
        texts = [
            "".join(draw.choices("ab𝔠d", k=draw.randint(3, 7))) for _ in range(300)
        ]
        edges_df = build_fuzzy_match_edges(
            create_df(spark, enumerate(texts), "id int, text string"),
            "id",
            "text",
            min_length=5,
        )
        matches = [
            (i, j)
            for (i, a), (j, b) in combinations(enumerate(texts), 2)
            if a == b
            or (min(len(a), len(b)) >= 5 and brute_force.within_one_edit(a, b))
        ]
        assert brute_force.connected_components(
            range(300), edges_df.collect()
        ) == brute_force.connected_components(range(300), matches)


class TestSpatial:
    @pytest.fixture
    def places(self, draw):
        """Generate point clusters from metres to about 100 km wide, including at the pole and across the date line."""
        clusters = [
            (48.0, 11.0, 1.0),
            (48.0, 11.0, 0.05),
            (48.1, 11.0, 0.00003),
            (48.0, 11.15, 0),
            (-16.0, 180.0, 0.4),
        ]
        cluster_points = [
            (
                lat + draw.uniform(-spread, spread),
                (lon + draw.uniform(-spread, spread) + 180) % 360 - 180,
            )
            for lat, lon, spread in clusters
            for _ in range(50)
        ]
        polar_points = [
            (draw.uniform(89.7, 90), draw.uniform(-180, 180)) for _ in range(25)
        ]
        all_points = [
            *cluster_points,
            *polar_points,
            (0.0, 0.0),
            (-0.0, -0.0),
            (-60.0, 5.0),
        ]
        return dict(zip(draw.sample(range(1000), len(all_points)), all_points))

    @staticmethod
    def points(spark, coordinates):
        schema = "key int, latitude double, longitude double"
        coordinates_df = create_df(
            spark, [(key, *lat_lon) for key, lat_lon in coordinates.items()], schema
        )
        return coordinates_df.select("key", cartesian_position().alias("position"))

    @pytest.mark.parametrize("capacity", [1000, 6])
    def test_nearest_neighbours(self, spark, places, capacity):
        expected = []
        for key in sorted(places):
            distances = {
                other: brute_force.haversine_km(places[key], places[other])
                for other in places
                if other % 3
            }
            neighbours = sorted(
                (round(km * 1000), other)
                for other, km in distances.items()
                if km <= 50 and other != key
            )
            for rank, (_, other) in enumerate(neighbours[:3], 1):
                expected.append(
                    (key, rank, other, pytest.approx(distances[other], abs=1e-9))
                )
        points_df = self.points(spark, places)
        assert (
            values(
                nearest_neighbours(
                    points_df, points_df.filter("key % 3 != 0"), 3, 50, capacity
                )
            )
            == expected
        )

    def test_coincident_points_avoid_all_pairs_comparison(self, spark):
        pole_df = spark.range(50_000).selectExpr(
            "id AS key", "90D AS latitude", "id / 500 AS longitude"
        )
        points_df = pole_df.select("key", cartesian_position().alias("position"))
        neighbour_counts_df = (
            nearest_neighbours(points_df, points_df, 2, 50)
            .groupBy("place", "neighbour")
            .count()
        )
        assert values(neighbour_counts_df) == [
            (1, 0, 49_999),
            (1, 1, 1),
            (2, 1, 49_998),
            (2, 2, 2),
        ]

    @pytest.mark.parametrize("capacity", [1000, 6])
    def test_clusters(self, spark, places, capacity):
        edges = [
            (a, b)
            for a, b in combinations(places, 2)
            if brute_force.haversine_km(places[a], places[b]) <= 10
        ]
        actual = (
            with_cluster(self.points(spark, places), 10, capacity)
            .select("key", "cluster")
            .collect()
        )
        assert brute_force.group_by_label(actual) == brute_force.connected_components(
            places, edges
        )
