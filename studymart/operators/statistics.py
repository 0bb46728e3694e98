"""Exact order statistics that avoid holding an entire group in memory."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the ``median`` of the non-null values per key, averaging the middle two when the count is even.

    Uses a per-key histogram, so it suits values such as counts, which have low cardinality even for a hot key.
    """
    histogram = (
        df.filter(F.isnotnull(value_col))
        .groupBy(key, value_col)
        .agg(F.count("*").alias("frequency"))
    )
    key_window = Window.partitionBy(key)
    cumulative = histogram.withColumns(
        {
            "through": F.sum("frequency").over(key_window.orderBy(value_col)),
            "total": F.sum("frequency").over(key_window),
        }
    )
    middle_values = cumulative.filter(
        "2 * (through - frequency) <= total AND total <= 2 * through"
    )
    return middle_values.groupBy(key).agg(F.avg(value_col).alias("median"))
