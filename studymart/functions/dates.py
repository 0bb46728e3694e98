"""Date and load timestamp helpers, independent of the session time zone and locale."""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from studymart.functions.columns import ColumnOrName, as_column

# A cast alone would also accept a bare year or padded text. Use \z because $ allows a trailing newline.
_MONTH_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}\z"
_MONTH_OR_DAY_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}(-[0-9]{2})?\z"


def parse_partial_date(text: ColumnOrName, full_dates: bool = False) -> Column:
    """Parse ``YYYY-MM`` as the first of the month, or null if invalid. ``full_dates`` also accepts ``YYYY-MM-DD``."""
    text = as_column(text)
    return F.when(
        text.rlike(_MONTH_OR_DAY_PATTERN if full_dates else _MONTH_PATTERN),
        text.try_cast("date"),
    )


def date_key(date_col: ColumnOrName) -> Column:
    """Return the date as a ``YYYYMMDD`` integer."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def month_number(date_col: ColumnOrName) -> Column:
    """Return the months since January of year 0, for calendar month differences that ignore the day of month."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(month_index: ColumnOrName) -> Column:
    """Convert a :func:`month_number` to the first day of that month."""
    month_index = as_column(month_index)
    return F.make_date(
        F.floor(month_index / 12).cast("int"), month_index % 12 + 1, F.lit(1)
    )


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min)


def end_of_day(day: date) -> datetime:
    return datetime.combine(day, time.max)


def stamp_literal(moment: datetime | None) -> Column:
    """A wall-clock time as ``timestamp_ntz``; a plain literal would be shifted by the local zone."""
    return F.lit(None if moment is None else moment.isoformat()).cast("timestamp_ntz")
