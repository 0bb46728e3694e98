"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A million rows of a few fixed-width columns produce a broadcast hash table of tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Grouping by the join key immediately before or after the
    join silently disables this optimization. Adding the key's hash to the join condition gives the join its
    own partitioning, which avoids both cases. A side that Spark finds to be small at runtime is still
    broadcast.

    The join keys must have the same types on both sides.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.xxhash64(*join_keys)
    joined = left.withColumn("_route", key_hash).join(
        right.withColumn("_route", key_hash), ["_route", *join_keys], how
    )
    return joined.drop("_route")


def anti_join_keys(
    df: DataFrame,
    keys_df: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    key_count: int | None = None,
) -> DataFrame:
    """Drop the rows of ``df`` that match ``keys_df``, a DataFrame of fixed-width key columns.

    Use this when ``df`` is expensive to shuffle. The keys are counted first, unless ``key_count`` gives an upper bound.
    Up to ``max_broadcast_rows`` keys are broadcast to avoid shuffling ``df``; otherwise both sides are shuffled.
    """
    num_keys = keys_df.count() if key_count is None else key_count
    return (
        _filter_by_keys(df, keys_df, "left_anti", num_keys <= max_broadcast_rows)
        if num_keys
        else df
    )


def semi_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the rows of ``df`` that match ``keys_df``. This is the complement of :func:`anti_join_keys`."""
    return _filter_by_keys(
        df, keys_df, "left_semi", keys_df.count() <= MAX_BROADCAST_ROWS
    )


def _filter_by_keys(
    df: DataFrame, keys_df: DataFrame, how: str, use_broadcast: bool
) -> DataFrame:
    joined = (
        df.join(F.broadcast(keys_df), keys_df.columns, how)
        if use_broadcast
        else skew_join(df, keys_df, keys_df.columns, how)
    )
    return joined.select(df.columns)
