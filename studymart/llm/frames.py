"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studymart.operators.joins import MAX_BROADCAST_ROWS, skew_join


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def exclude_column_names(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the names not in ``excluded``, comparing case-insensitively as Spark does."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]


def pack_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with the working ``columns``."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )


def unpack_columns(rows: DataFrame, *added_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``added_columns``, which replace input columns of the same name."""
    passthrough_columns = exclude_column_names(
        rows.schema["row"].dataType.names, added_columns
    )
    return rows.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        *added_columns
    )


def look_up(
    rows: DataFrame,
    table: DataFrame,
    key: str | list[str],
    how: str = "inner",
    entries: int | None = None,
) -> DataFrame:
    """Join wide rows to a narrow lookup table, broadcasting a small table to avoid shuffling the rows.

    The table must have fixed-width columns or arrays of fixed-width values. It is broadcast if its total number of rows
    and array elements is at most ``MAX_BROADCAST_ROWS``; otherwise both sides are shuffled. Pass an upper bound as
    ``entries`` to skip counting them.
    """
    if entries is None:
        array_columns = (
            name for name, dtype in table.dtypes if dtype.startswith("array")
        )
        lengths = (F.coalesce(F.array_size(name), F.lit(0)) for name in array_columns)
        entries = table.agg(F.sum(sum(lengths, F.lit(1)))).first()[0] or 0
    if entries <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(table), key, how)
    return skew_join(rows, table, key, how)


def with_start_offsets(rows: DataFrame, length: Column, order_by: Column) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``length`` ordered by ``part`` and then ``order_by``.

    A part is the output of one task. The only unpartitioned window processes just one row per part.
    """
    parts = rows.groupBy("part").agg(F.sum(length).alias("size"))
    parts = parts.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("start"),
    )
    offset_in_part = (
        F.sum(length).over(Window.partitionBy("part").orderBy(order_by)) - length
    )
    return rows.join(parts, "part").withColumn("start", F.col("start") + offset_in_part)
