"""Point-in-time views of append-only tables with one row per observation of a key."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studymart.functions.columns import is_distinct_from
from studymart.functions.dates import end_of_day, stamp_literal
from studymart.operators.rows import first_per_key


def get_daily_states(df: DataFrame, key: str, timestamp_col: str) -> DataFrame:
    """Deduplicate to the latest row per key and ``day``. Days without a row are not filled in."""
    return first_per_key(
        df.withColumn("day", F.col(timestamp_col).cast("date")),
        [key, "day"],
        [F.desc(timestamp_col)],
    )


def get_states_as_of(
    df: DataFrame,
    key: str,
    timestamp_col: str,
    value_cols: Sequence[str],
    days: Sequence[date],
) -> DataFrame:
    """Return each key's latest ``value_cols`` as of the end of each ``day`` in ``days``, in a single aggregation."""
    state = F.struct(*value_cols)
    daily_state_exprs = (
        F.struct(
            F.lit(day).alias("day"),
            F.max_by(
                state,
                F.when(
                    F.col(timestamp_col) <= stamp_literal(end_of_day(day)),
                    F.col(timestamp_col),
                ),
            ).alias("state"),
        )
        for day in days
    )
    states = (
        df.groupBy(key)
        .agg(F.array(*daily_state_exprs).alias("states"))
        .select(key, F.inline("states"))
    )
    return states.filter(F.isnotnull("state")).select(key, "day", "state.*")


def forward_fill(
    states: DataFrame, keys: Sequence[str], days: Sequence[date]
) -> DataFrame:
    """Forward-fill each key's latest state to each date in ``days``, setting ``day`` to that date.

    ``states`` has one row per key and ``day``. Each row is exploded over the days before the key's next row, so
    the cost is proportional to the output size and no join against the dates is needed.
    """
    next_state_date = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    effective_days = F.filter(
        F.lit(list(days)).cast("array<date>"),
        lambda day: (day >= F.col("day"))
        & (F.isnull("_replaced_on") | (day < F.col("_replaced_on"))),
    )
    return (
        states.withColumn("_replaced_on", next_state_date)
        .withColumn("day", F.explode(effective_days))
        .drop("_replaced_on")
    )


def build_validity_periods(
    df: DataFrame, key: str, timestamp_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history: one row per version of a key's ``tracked_cols``, valid until the next change.

    Rows with the same key and timestamp must be exact duplicates. They are deduplicated first, so a key's window
    holds at most one row per load.
    """
    key_window = Window.partitionBy(key).orderBy(timestamp_col)
    tracked_values = F.struct(*tracked_cols)
    version_starts = (
        df.select(key, timestamp_col, *tracked_cols)
        .distinct()
        .withColumn(
            "_starts",
            is_distinct_from(tracked_values, F.lag(tracked_values).over(key_window)),
        )
        .filter("_starts")
    )
    valid_to = F.lead(timestamp_col).over(key_window)
    return version_starts.select(
        key,
        F.row_number().over(key_window).alias("version_no"),
        *tracked_cols,
        F.col(timestamp_col).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )
