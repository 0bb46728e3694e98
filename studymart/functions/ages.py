"""Parse and classify age limits, which the registry provides as strings such as ``18 Years``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from studymart.functions.columns import ColumnOrName, as_column

_NUMBER_AND_UNIT_PATTERN = r"(?U)\A\s*([+-]?[0-9]+)(?!\S)\s*(\S*)"
_UNITS_PER_YEAR = {"month": 12, "week": 52, "day": 365}
_SUB_DAY_UNITS = ("hour", "hours", "minute", "minutes")


def parse_age_years(text: ColumnOrName, unit_aware: bool = False) -> Column:
    """Parse the first token as an integer, returning null if it is not one.

    Staging ignores the unit, so ``72 Months`` yields 72. Set ``unit_aware`` to convert to whole years instead.
    """
    number = F.regexp_extract(text, _NUMBER_AND_UNIT_PATTERN, 1).try_cast("int")
    if not unit_aware:
        return number
    unit = F.lower(F.regexp_extract(text, _NUMBER_AND_UNIT_PATTERN, 2))
    years = F.when(unit.isin(*_SUB_DAY_UNITS) & number.isNotNull(), 0)
    for unit_name, units_per_year in _UNITS_PER_YEAR.items():
        years = years.when(
            unit.isin(unit_name, f"{unit_name}s"), F.floor(number / units_per_year)
        )
    return years.otherwise(number).cast("int")


def age_group(min_age: ColumnOrName, max_age: ColumnOrName) -> Column:
    """Classify a study by eligible age. The minimum age takes precedence, and a null limit matches no condition."""
    min_age = as_column(min_age)
    max_age = as_column(max_age)
    return (
        F.when(min_age >= 65, "Seniors")
        .when(min_age >= 18, "Adults")
        .when(max_age < 18, "Pediatric")
        .otherwise("All Ages")
    )
