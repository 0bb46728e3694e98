"""Exact similarity joins on sets and strings that avoid an all-pairs comparison."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studymart.operators.joins import skew_join
from studymart.operators.rows import repartition_evenly
from studymart.sources.scratch import materialize

# Use two differently seeded 64-bit hashes, since a single hash would collide across billions of values.
_HASH_HALVES = ("_high", "_low")
_COPIES_PER_SLICE = 256


def set_fingerprint(member_col: str) -> Column:
    """Aggregate a group of distinct members into an order-independent 128-bit fingerprint."""
    return F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(half), member_col)).alias(half)
            for half in _HASH_HALVES
        )
    )


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all set pairs with Jaccard similarity >= ``threshold``, as ``id_a < id_b``, ``shared``, ``similarity``.

    ``members`` has one row per distinct ``id`` and ``member`` and stays in long format, so sets can be of any size.
    Identical sets are deduplicated by a 128-bit fingerprint before the search. The search uses prefix
    filtering (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008): two similar sets must
    share one of their rarest members. Frequent members count fully towards similarity but rarely generate candidates.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    members = materialize(members)
    sets = (
        members.groupBy("id")
        .agg(F.count("*").alias("size"), set_fingerprint("member").alias("fingerprint"))
        .filter(F.col("size") >= min_size)
    )
    slice_count = F.ceil(F.count("*") / _COPIES_PER_SLICE).alias("slices")
    canonical_sets = sets.groupBy("fingerprint").agg(
        F.min("id").alias("original"), slice_count
    )
    canonical_mapping = materialize(
        skew_join(sets, canonical_sets, "fingerprint").drop("fingerprint")
    )

    distinct_sets = canonical_mapping.filter("id = original").select("id", "size")
    self_matches = distinct_sets.selectExpr(
        "id AS original_a", "id AS original_b", "size AS shared", "size AS either"
    )
    matches = self_matches.union(
        _match_distinct_sets(skew_join(members, distinct_sets, "id"), threshold)
    )
    return _expand_matches_to_duplicates(matches, canonical_mapping).selectExpr(
        "least(a, b) AS id_a",
        "greatest(a, b) AS id_b",
        "shared",
        "shared / either AS similarity",
    )


def _expand_matches_to_duplicates(
    matches: DataFrame, canonical_mapping: DataFrame
) -> DataFrame:
    """Expand each match between canonical sets to every pair ``a`` and ``b`` of their duplicates.

    The duplicates of each set are hashed into slices, and the slice pairs are repartitioned across all tasks.
    """
    with_slice = canonical_mapping.withColumn(
        "slice", F.pmod(F.xxhash64("id"), "slices")
    )
    slices = materialize(
        with_slice.groupBy("original", "slice").agg(F.collect_list("id").alias("ids"))
    )
    slices_by_side = {
        side: slices.toDF(f"original_{side}", f"slice_{side}", side) for side in "ab"
    }
    for side in "ab":
        matches = repartition_evenly(
            skew_join(matches, slices_by_side[side].drop(side), f"original_{side}")
        )
    for side in "ab":
        matches = skew_join(
            matches, slices_by_side[side], [f"original_{side}", f"slice_{side}"]
        )
    pairs = (
        repartition_evenly(matches)
        .withColumn("a", F.explode("a"))
        .withColumn("b", F.explode("b"))
    )
    return pairs.filter("original_a != original_b OR a < b")


def _match_distinct_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per pair of distinct, similar sets, with their IDs, intersection size and union size."""
    frequencies = members.groupBy("member").agg(F.count("*").alias("frequency"))
    members = materialize(skew_join(members, frequencies, "member"))
    # Members with the same frequency enter a prefix together, so a set's window needs only one row per frequency.
    rarer_count = F.sum("count").over(
        Window.partitionBy("id").orderBy("frequency")
    ) - F.col("count")
    ranks = (
        members.groupBy("id", "frequency")
        .count()
        .select("id", "frequency", rarer_count.alias("rarer"))
    )
    ranked = skew_join(members, ranks, ["id", "frequency"])

    def select_prefixes(side: str, min_overlap: Fraction) -> DataFrame:
        prefix_members = ranked.filter(
            _ratio_at_least_sql("size - rarer", "size", min_overlap)
        )
        return prefix_members.selectExpr(
            "member", f"id AS id_{side}", f"size AS size_{side}"
        )

    # The smaller set needs an overlap ratio above the threshold, which shortens its prefix.
    candidates = (
        skew_join(
            select_prefixes("a", 2 * threshold / (1 + threshold)),
            select_prefixes("b", threshold),
            "member",
        )
        .filter("size_a < size_b OR (size_a = size_b AND id_a < id_b)")
        .filter(_ratio_at_least_sql("size_a", "size_b", threshold))
        .drop("member")
        .distinct()
    )
    candidate_members = skew_join(
        candidates, members.selectExpr("id AS id_a", "member"), "id_a"
    )
    return (
        skew_join(
            candidate_members,
            members.selectExpr("id AS id_b", "member"),
            ["id_b", "member"],
            "left_semi",
        )
        .groupBy(candidates.columns)
        .agg(F.count("*").alias("shared"))
        .selectExpr("id_a", "id_b", "shared", "size_a + size_b - shared AS either")
        .filter(_ratio_at_least_sql("shared", "either", threshold))
    )


def _ratio_at_least_sql(numerator: str, denominator: str, ratio: Fraction) -> str:
    """Build SQL for ``numerator / denominator >= ratio``, using integers to avoid rounding errors at the threshold."""
    return f"({numerator}) * {ratio.denominator} >= {denominator} * {ratio.numerator}"


def build_fuzzy_match_edges(
    df: DataFrame,
    node_col: str,
    text_col: str,
    min_length: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Build edges connecting nodes whose strings are equal, or one edit apart and both at least ``min_length`` long.

    An edit inserts, deletes or replaces one character. Only rows with the same ``within`` blocking keys are compared.

    Each distinct string is split into a prefix and a suffix at every position, once unchanged and once with the
    character there deleted. Two strings are one edit apart if and only if they share such a split. All strings with the
    same split therefore match each other, so linking each to the smallest node connects them without enumerating pairs.
    """
    distinct_texts = df.groupBy(*within, text_col).agg(F.min(node_col).alias("target"))
    exact_matches = skew_join(
        df.select(*within, text_col, F.col(node_col).alias("source")),
        distinct_texts,
        [*within, text_col],
    )
    splits = _hashed_splits(
        distinct_texts.filter(F.length(text_col) >= min_length), text_col, within
    )
    # A split is shared by at most one string per character of the alphabet, so these window partitions are small.
    fuzzy_matches = splits.select(
        "source", F.min("source").over(Window.partitionBy(*_HASH_HALVES))
    )
    return (
        exact_matches.select("source", "target")
        .union(fuzzy_matches)
        .filter("source != target")
    )


def _hashed_splits(texts: DataFrame, text_col: str, within: Sequence[str]) -> DataFrame:
    """Return a ``source`` and a hash for every split of each string, in time linear in the string length.

    Each character is hashed with its offset from the start if it is in the prefix, or from the end if in the suffix. A
    split's hash is the XOR of these hashes, so it can be computed with a running aggregate.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed_texts = texts.select(
        F.col("target").alias("source"),
        F.length(text_col).alias("length"),
        F.col(text_col).alias("text"),
        *(F.xxhash64(F.lit(half), *within).alias(half) for half in _HASH_HALVES),
        F.xxhash64(*within, text_col).alias("spelling"),
    )
    characters = hashed_texts.repartition(
        num_partitions, "source", "spelling"
    ).selectExpr("* EXCEPT (text)", "posexplode(split(text, '')) AS (place, character)")
    text_window = Window.partitionBy("source", "spelling")
    running_window = text_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    for half in _HASH_HALVES:
        prefix_char_hash, suffix_char_hash = (
            F.expr(f"xxhash64('{half}', character, {offset})")
            for offset in ("place", "place - length")
        )
        split_hash = F.col(half).bitwiseXOR(
            F.bit_xor(suffix_char_hash).over(text_window)
        )
        split_hash = split_hash.bitwiseXOR(
            F.bit_xor(prefix_char_hash.bitwiseXOR(suffix_char_hash)).over(
                running_window
            )
        )
        characters = characters.withColumns(
            {
                f"after{half}": split_hash,
                f"head{half}": prefix_char_hash,
                f"tail{half}": suffix_char_hash,
            }
        )

    def build_split_sql(template: str) -> str:
        return f"struct({', '.join(f'{template.format(half)} AS {half}' for half in _HASH_HALVES)})"

    split_after, split_deleted, split_before = map(
        build_split_sql,
        ("after{0}", "after{0} ^ head{0}", "after{0} ^ head{0} ^ tail{0}"),
    )
    splits_sql = f"if(place = 0, array({split_before}, {split_deleted}, {split_after}), array({split_deleted}, {split_after}))"
    return characters.selectExpr("source", f"inline({splits_sql})")
