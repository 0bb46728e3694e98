"""Attributes derived from the columns of a study row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from studymart.functions.dates import month_number, parse_partial_date
from studymart.model.vocabulary import ACTIVE_STATUSES, STOPPED_STATUSES


def has_status(*statuses: str) -> Column:
    """Return whether ``overall_status`` exactly matches one of ``statuses``; false if it is null."""
    return F.col("overall_status").isin(*statuses).eqNullSafe(True)


def is_active() -> Column:
    return has_status(*ACTIVE_STATUSES)


def is_stopped_early() -> Column:
    return has_status(*STOPPED_STATUSES)


def known_enrollment() -> Column:
    """Return ``enrollment_count`` if positive, otherwise null. Zero and negative counts are placeholders."""
    count = F.col("enrollment_count")
    return F.when(count > 0, count)


def total_enrollment() -> Column:
    """Return an aggregate expression that sums the known enrollments, defaulting to 0."""
    return F.coalesce(F.sum(known_enrollment()), F.lit(0))


def enrollment_category() -> Column:
    count = F.col("enrollment_count")
    return (
        F.when(count >= 1000, "Large")
        .when(count >= 100, "Medium")
        .when(count > 0, "Small")
        .otherwise("Unknown")
    )


def study_month(column: str, full_dates: bool = True) -> Column:
    """Return the month number for one of the study's date strings, or null if the date is invalid."""
    return month_number(parse_partial_date(column, full_dates))


def duration_months(full_dates: bool = True) -> Column:
    """Return the calendar months from ``start_date`` to ``completion_date``; negative if completion is earlier."""
    return study_month("completion_date", full_dates) - study_month(
        "start_date", full_dates
    )
