"""The date dimension."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studymart.functions.dates import date_key

# Hard-coded because date_format casts to a timestamp, which makes it depend on the time zone.
MONTH_NAMES = "January February March April May June July August September October November December".split()
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

FIRST_DAY = date(1980, 1, 1)
LAST_DAY = date(2099, 12, 31)


def build_date_dimension(
    holidays: DataFrame, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Build one row per day in the inclusive range. Weeks are ISO weeks and start on Monday (day 1)."""
    day_count = max((last_day - first_day).days + 1, 0)
    days = holidays.sparkSession.range(day_count).select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("full_date")
    )
    holiday_dates = holidays.select(
        F.col("holiday_date").alias("full_date"), F.lit(True).alias("day_off")
    ).distinct()
    weekday = F.weekday("full_date")
    return days.join(holiday_dates, "full_date", "left").select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.element_at(F.lit(MONTH_NAMES), F.month("full_date")).alias("month_name"),
        F.weekofyear("full_date").alias("week"),
        F.dayofmonth("full_date").alias("day_of_month"),
        (weekday + 1).alias("day_of_week"),
        F.lit(DAY_NAMES)[weekday].alias("day_name"),
        (weekday >= DAY_NAMES.index("Saturday")).alias("is_weekend"),
        F.isnotnull("day_off").alias("is_holiday"),
    )
