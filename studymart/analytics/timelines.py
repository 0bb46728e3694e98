"""Study timeline reports, based on start and completion dates rather than status."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studymart.functions.dates import month_number, month_start
from studymart.functions.studies import is_active, study_month
from studymart.marts.measures import with_country
from studymart.operators.intervals import find_peak_overlap, count_active_per_step
from studymart.operators.joins import skew_join


def get_study_month_ranges(studies: DataFrame) -> DataFrame:
    """Return each study's ``first`` and ``last`` month number, or null where the date is missing or invalid."""
    return studies.select(
        "study_key",
        study_month("start_date").alias("first"),
        study_month("completion_date").alias("last"),
    )


def count_quarterly_starts_and_completions(studies: DataFrame) -> DataFrame:
    """Count starts and completions per quarter, zero-filling gaps, with year-on-year change and running totals.

    The unpartitioned windows run on quarterly aggregates, which four-digit years limit to fewer than 40,000 rows.
    """
    quarterly_counts = (
        get_study_month_ranges(studies)
        .selectExpr(
            "stack(2, first div 3, 1, 0, last div 3, 0, 1) AS (number, starts, completions)"
        )
        .filter(F.isnotnull("number"))
        .groupBy("number")
        .agg(F.sum("starts").alias("starts"), F.sum("completions").alias("completions"))
    )
    quarter_window = Window.orderBy("number")
    filled_counts = (
        quarterly_counts.withColumn(
            "next_number", F.lead("number").over(quarter_window)
        )
        .withColumn(
            "gap", F.expr("explode(sequence(0, coalesce(next_number - number - 1, 0)))")
        )
        .selectExpr(
            "number + gap AS number",
            "if(gap = 0, starts, 0) AS starts",
            "if(gap = 0, completions, 0) AS completions",
        )
    )
    return filled_counts.select(
        F.expr("int(number div 4) AS year"),
        F.expr("int(number % 4 + 1) AS quarter"),
        "starts",
        "completions",
        (F.col("starts") - F.lag("starts", 4).over(quarter_window)).alias(
            "starts_change"
        ),
        F.sum("starts").over(quarter_window).alias("cumulative_starts"),
        F.sum("completions").over(quarter_window).alias("cumulative_completions"),
    )


def count_running_studies_by_country(
    studies: DataFrame, study_sites: DataFrame, sites: DataFrame
) -> DataFrame:
    """Count running, starting and ending studies per country and month. Each study is counted once per country."""
    intervals = _join_running_periods(
        with_country(study_sites, sites), "country", studies
    )
    return count_active_per_step(intervals, "country").select(
        "country",
        month_start("step").alias("month_start"),
        "running",
        "starting",
        "ending",
    )


def compute_peak_site_loads(studies: DataFrame, study_sites: DataFrame) -> DataFrame:
    """Compute each site's peak monthly count of concurrent studies and the first month it was reached."""
    return find_peak_overlap(
        _join_running_periods(study_sites, "site_key", studies), "site_key"
    ).select(
        "site_key",
        F.col("intervals").alias("studies"),
        F.col("peak").alias("peak_studies"),
        month_start("step").alias("peak_month"),
    )


def find_overdue_studies(
    studies: DataFrame, as_of: date, max_unverified_months: int = 24
) -> DataFrame:
    """Find active studies that are past their completion month or unverified for over ``max_unverified_months``.

    Studies without a valid verification date count as never verified and are included with null ``months_unverified``.
    """
    as_of_month = month_number(F.lit(as_of))
    return (
        studies.filter(is_active())
        .select(
            "study_key",
            "nct_id",
            "overall_status",
            (as_of_month - study_month("completion_date")).alias(
                "months_past_completion"
            ),
            (as_of_month - study_month("status_verified_date")).alias(
                "months_unverified"
            ),
        )
        .filter(
            f"months_past_completion > 0 OR months_unverified > {max_unverified_months} OR months_unverified IS NULL"
        )
    )


def _join_running_periods(
    links: DataFrame, location_column: str, studies: DataFrame
) -> DataFrame:
    valid_ranges = get_study_month_ranges(studies).filter("first <= last")
    return skew_join(
        links.select("study_key", location_column).distinct(), valid_ranges, "study_key"
    )
