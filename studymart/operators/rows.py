"""DataFrame helpers for top-N selection per key, unions and repartitioning."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studymart.functions.columns import ColumnOrName, as_column


def top_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in the column named by ``rank``.

    Spark applies the limit within each input partition before the shuffle, so a hot key sends at most
    ``limit`` rows per partition to its task.
    """
    ranked = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"{rank} <= {limit}")


def first_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the entire first row. Its nulls are never filled from other rows."""
    return top_per_key(df, keys, order_by, 1, rank="_rank").drop("_rank")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    Spark sizes tasks by their input, so a small input with a large fan-out would otherwise run in only a few tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *df.columns
    )


def distinct_days(df: DataFrame, column: ColumnOrName) -> list[date]:
    """Return the distinct dates in a date or timestamp column, oldest first. Only one row per day is collected."""
    days = df.select(as_column(column).cast("date")).distinct().collect()
    return sorted(day for (day,) in days if day is not None)
