"""Window functions for window partitions that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SIZE = 65_536


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add a ``previous`` struct with ``order_col`` and ``value_cols`` from the key's preceding row, or null if none.

    ``order_col`` must be an integer that is unique within a key, and keys must be non-null. A plain ``lag`` would sort
    all rows of a key in one task. This applies ``lag`` within blocks of consecutive values instead, and the first row
    of each block gets the last row of the preceding block from an aggregate with one row per block.
    """
    with_block = df.withColumn("_block", F.expr(f"{order_col} div {block_size}"))
    block_keys = [*keys, "_block"]
    current_row = F.struct(order_col, *value_cols)
    block_boundaries = (
        with_block.groupBy(*block_keys)
        .agg(F.max_by(current_row, order_col).alias("_last"))
        .select(
            *block_keys,
            F.lag("_last")
            .over(Window.partitionBy(*keys).orderBy("_block"))
            .alias("_carried"),
        )
    )
    previous_in_block = F.lag(current_row).over(
        Window.partitionBy(*block_keys).orderBy(order_col)
    )
    return (
        with_block.join(block_boundaries, block_keys)
        .withColumn("previous", F.coalesce(previous_in_block, "_carried"))
        .drop("_block", "_carried")
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], block_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Add a 1-based ``rank`` within each key, in ascending order of ``block_cols`` and then ``order_col``.

    Rows are numbered within their block and offset by the row count of the preceding blocks, so no task sorts more
    than one block of a key. None of the columns may be null.
    """
    block_keys = [*keys, *block_cols]
    preceding_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy(*block_cols)
    ) - F.col("count")
    offsets = (
        df.groupBy(*block_keys)
        .count()
        .select(*block_keys, preceding_count.alias("_before"))
    )
    rank_in_block = F.row_number().over(
        Window.partitionBy(*block_keys).orderBy(order_col)
    )
    return (
        df.join(offsets, block_keys)
        .withColumn("rank", F.col("_before") + rank_in_block)
        .drop("_before")
    )
