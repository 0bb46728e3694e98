"""Co-occurrence counts for market basket analysis.

``items`` has one row per distinct ``basket`` and ``item``, and ``subjects`` one per ``basket`` and ``subject``.

Pair generation is quadratic in basket size, so a single huge basket would dominate the job with pairs that occur
nowhere else. These operators therefore exclude each item's largest basket, generate pairs from the remaining
baskets, and add the excluded basket back with a lookup. The results are exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studymart.operators.joins import skew_join
from studymart.operators.rows import first_per_key, repartition_evenly, top_per_key
from studymart.operators.similarity import set_fingerprint
from studymart.sources.scratch import materialize

# Baskets with at most this many subjects have a bounded join fan-out, so they are joined directly.
MAX_DIRECT_SUBJECTS = 16


def find_cooccurring_pairs(items: DataFrame) -> DataFrame:
    """Return pairs ``item_a < item_b`` sharing two or more baskets, with ``together``, ``baskets_a`` and ``baskets_b``.

    The smaller of two shared baskets is neither item's largest, so every such pair is generated. The only shared
    basket that pair generation can miss is the smaller of the two items' largest baskets.
    """
    items_with_size = skew_join(items, _basket_sizes(items), "basket")
    item_stats = items_with_size.groupBy("item").agg(
        F.count("*").alias("baskets"),
        F.max(F.struct("size", "basket")).alias("largest"),
    )
    pairable_items = skew_join(items, item_stats, "item").filter(
        "basket != largest.basket"
    )

    def select_with_suffix(suffix: str) -> DataFrame:
        return pairable_items.selectExpr(
            "basket",
            *(f"{column} AS {column}_{suffix}" for column in item_stats.columns),
        )

    pairs = skew_join(
        select_with_suffix("a"), select_with_suffix("b"), "basket"
    ).filter("item_a < item_b")
    lookup_key_exprs = (
        "least(largest_a, largest_b).basket AS basket",
        "if(largest_a < largest_b, item_b, item_a) AS item",
    )
    pair_cols = ["item_a", "item_b", "baskets_a", "baskets_b"]
    pair_counts = (
        pairs.selectExpr(*pair_cols, *lookup_key_exprs)
        .groupBy(*pair_cols, "basket", "item")
        .count()
    )
    return (
        _add_excluded_basket_count(pair_counts, items)
        .filter("together >= 2")
        .select(*pair_cols, "together")
    )


def top_cooccurring_items(
    subjects: DataFrame,
    items: DataFrame,
    top_n: int,
    max_direct_subjects: int = MAX_DIRECT_SUBJECTS,
) -> DataFrame:
    """Return the ``top_n`` items per ``subject`` by shared basket count, as ``place``, ``item`` and ``together``.

    Ties are broken by ascending item. Subjects in the same set of high-fan-out baskets share a proxy subject, so those
    baskets are counted once per set. An item that co-occurs only there can rank only if it is in the proxy's top N.
    """
    subjects = materialize(subjects)
    items = materialize(items)
    high_fanout_baskets = materialize(_crowded(subjects, max_direct_subjects))
    direct_pairs = skew_join(
        skew_join(subjects, high_fanout_baskets, "basket", "left_anti"), items, "basket"
    )
    if high_fanout_baskets.isEmpty():
        return _rank_top_items(
            direct_pairs.groupBy("subject", "item").agg(F.count("*").alias("together")),
            top_n,
        )

    high_fanout_subjects = skew_join(
        subjects, high_fanout_baskets, "basket", "left_semi"
    )
    basket_sets = high_fanout_subjects.groupBy("subject").agg(
        set_fingerprint("basket").alias("baskets")
    )
    proxies = materialize(
        skew_join(
            basket_sets,
            basket_sets.groupBy("baskets").agg(F.min("subject").alias("proxy")),
            "baskets",
        )
    )
    proxy_baskets = skew_join(
        high_fanout_subjects, proxies.filter("subject = proxy"), "subject", "left_semi"
    )
    largest_baskets = materialize(_largest_baskets(proxy_baskets, items))
    proxy_candidates = materialize(
        _find_top_candidates(
            repartition_evenly(proxy_baskets), items, largest_baskets, top_n
        )
    )

    proxy_top_items = _rank_top_items(
        _add_excluded_basket_count(proxy_candidates, items), top_n
    ).selectExpr("subject AS proxy", "item")
    inherited_candidates = skew_join(proxies, proxy_top_items, "proxy").selectExpr(
        "subject", "item", "0 AS own"
    )
    candidates = inherited_candidates.union(
        direct_pairs.selectExpr("subject", "item", "1")
    )
    direct_counts = candidates.groupBy("subject", "item").agg(F.sum("own").alias("own"))
    excluded_baskets = skew_join(
        proxies, largest_baskets.selectExpr("subject AS proxy", "basket"), "proxy"
    )
    proxy_counts = proxy_candidates.selectExpr("subject AS proxy", "item", "count")
    pair_counts = skew_join(
        skew_join(direct_counts, excluded_baskets, "subject", "left"),
        proxy_counts,
        ["proxy", "item"],
        "left",
    )
    return _rank_top_items(
        _add_excluded_basket_count(
            pair_counts.withColumn("count", F.expr("own + coalesce(count, 0)")), items
        ),
        top_n,
    )


def _find_top_candidates(
    subjects: DataFrame, items: DataFrame, largest_baskets: DataFrame, top_n: int
) -> DataFrame:
    """Return each subject's top-N candidate items, with their ``count`` outside its largest ``basket``.

    Items that co-occur only in that basket all tie at one, so only the first ``top_n`` in sort order can qualify.
    """
    pairs = _items_in_other_baskets(subjects, items, largest_baskets).withColumn(
        "count", F.lit(1)
    )
    first_items = top_per_key(items, ["basket"], ["item"], top_n)
    fallbacks = skew_join(largest_baskets, first_items, "basket").selectExpr(
        "subject", "basket", "item", "0 AS count"
    )
    return (
        pairs.union(fallbacks)
        .groupBy("subject", "basket", "item")
        .agg(F.sum("count").alias("count"))
    )


def count_cooccurring_items(
    subjects: DataFrame,
    items: DataFrame,
    max_direct_subjects: int = MAX_DIRECT_SUBJECTS,
) -> DataFrame:
    """Count the distinct co-occurring items per ``subject`` as ``companions``, omitting subjects with none.

    Here ``items`` may contain duplicates. A basket with few subjects has a low join fan-out and is never worth
    excluding. If all baskets are like that, the extra steps run on empty input.
    """
    high_fanout_items = skew_join(
        items, _crowded(subjects, max_direct_subjects), "basket", "left_semi"
    ).distinct()
    largest_baskets = _largest_baskets(subjects, high_fanout_items)
    pairs = _items_in_other_baskets(subjects, items, largest_baskets).distinct()
    additional_items = skew_join(
        pairs, high_fanout_items, ["basket", "item"], "left_anti"
    )
    counts = largest_baskets.select("subject", "size").union(
        additional_items.selectExpr("subject", "1")
    )
    return counts.groupBy("subject").agg(F.sum("size").alias("companions"))


def _crowded(subjects: DataFrame, max_direct_subjects: int) -> DataFrame:
    return (
        subjects.groupBy("basket")
        .count()
        .filter(F.col("count") > max_direct_subjects)
        .select("basket")
    )


def _rank_top_items(pair_counts: DataFrame, top_n: int) -> DataFrame:
    ranked = top_per_key(pair_counts, ["subject"], [F.desc("together"), "item"], top_n)
    return ranked.select("subject", "place", "item", "together")


def _largest_baskets(subjects: DataFrame, items: DataFrame) -> DataFrame:
    return first_per_key(
        skew_join(subjects, _basket_sizes(items), "basket"),
        ["subject"],
        [F.desc("size"), "basket"],
    )


def _items_in_other_baskets(
    subjects: DataFrame, items: DataFrame, largest_baskets: DataFrame
) -> DataFrame:
    """Return a row per item in each of a subject's non-excluded baskets. ``basket`` holds the excluded one, if any."""
    with_largest_basket = skew_join(
        subjects,
        largest_baskets.selectExpr("subject", "basket AS largest"),
        "subject",
        "left",
    )
    pairs = skew_join(
        with_largest_basket.filter("basket IS DISTINCT FROM largest"), items, "basket"
    )
    return pairs.selectExpr("subject", "largest AS basket", "item")


def _basket_sizes(items: DataFrame) -> DataFrame:
    return items.groupBy("basket").agg(F.count("*").alias("size"))


def _add_excluded_basket_count(pair_counts: DataFrame, items: DataFrame) -> DataFrame:
    """Compute ``together`` as ``count``, plus one if the row's excluded basket contains its item."""
    joined = skew_join(
        pair_counts,
        items.selectExpr("basket", "item", "1 AS _found"),
        ["basket", "item"],
        "left",
    )
    return joined.withColumn("together", F.expr("count + coalesce(_found, 0)"))
