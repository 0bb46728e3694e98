"""Incremental refresh steps: find the high-water mark, filter to newer rows and upsert them."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studymart.functions.dates import stamp_literal
from studymart.operators.joins import anti_join_keys
from studymart.operators.rows import union_all


def high_water_mark(target: DataFrame, timestamp_col: str) -> datetime | None:
    """Return the latest timestamp in the target, or None if it is empty."""
    latest_row = target.select(timestamp_col).orderBy(F.desc(timestamp_col)).first()
    return None if latest_row is None else latest_row[0]


def is_after(timestamp_col: str, watermark: datetime | None) -> Column:
    """Return a predicate matching rows strictly newer than ``watermark``, or all rows if it is None."""
    return (
        F.lit(True)
        if watermark is None
        else F.col(timestamp_col) > stamp_literal(watermark)
    )


def upsert(
    target: DataFrame, delta: DataFrame, key: str, max_delta_rows: int | None = None
) -> DataFrame:
    """Upsert ``delta`` into ``target``, replacing rows with a matching key and inserting the rest.

    The delta must have unique keys and at most ``max_delta_rows`` rows, if given. A small delta avoids shuffling the
    target. Matched rows are replaced in full and none are deleted. Columns only in the delta are appended, null for
    retained target rows; columns only in the target are kept, null for delta rows.
    """
    return union_all(
        [anti_join_keys(target, delta.select(key), key_count=max_delta_rows), delta]
    )
