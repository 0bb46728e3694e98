"""Eligibility criteria parsing. Each study has one free-text field of headings, each followed by a list or prose."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studymart.functions.studies import has_status, is_stopped_early

# A heading must start a line or end with a colon.
_SECTION_TITLE_PATTERN = "(?:key )?(inclusion|exclusion) criteria"
_SECTION_SPLIT_PATTERN = (
    rf"(?m)^(?=[ \t]*{_SECTION_TITLE_PATTERN})|(?<!key )\b(?={_SECTION_TITLE_PATTERN}:)"
)
_HEADING_PATTERN = rf"\A[ \t]*{_SECTION_TITLE_PATTERN}[ \t]*:?"
_ITEM_SPLIT_PATTERN = r"(?m)^[ \t]*(?:[*•-]|[0-9]+[.)])(?!\S)|\n[ \t\r]*\n"


def explode_criteria(studies: DataFrame) -> DataFrame:
    """Explode studies into one row per ``criterion``, lowercased and with whitespace normalized.

    Text is split on bullets, list numbers, headings and blank lines, so wrapped lines and paragraphs stay intact.
    ``kind`` is ``inclusion`` or ``exclusion`` based on the preceding heading, or null if there is none.
    """
    return (
        studies.withColumn(
            "section",
            F.explode(F.split(F.lower("eligibility_criteria"), _SECTION_SPLIT_PATTERN)),
        )
        .withColumn(
            "kind",
            F.nullif(F.regexp_extract("section", _HEADING_PATTERN, 1), F.lit("")),
        )
        .withColumn(
            "criterion",
            F.explode(
                F.split(
                    F.regexp_replace("section", _HEADING_PATTERN, ""),
                    _ITEM_SPLIT_PATTERN,
                )
            ),
        )
        .withColumn("criterion", F.trim(F.regexp_replace("criterion", r"\s+", " ")))
        .filter("criterion != ''")
        .drop("section")
    )


def summarize_criteria_usage(studies: DataFrame) -> DataFrame:
    """Count studies per kind and criterion, and compute the early-stop rate among those that have ended."""
    stopped_flag = (
        F.when(is_stopped_early(), 1).when(has_status("COMPLETED"), 0).alias("stopped")
    )
    return (
        explode_criteria(studies)
        .select("study_key", "kind", "criterion", stopped_flag)
        .distinct()
        .groupBy("kind", "criterion")
        .agg(
            F.count("*").alias("studies"),
            F.count("stopped").alias("ended"),
            F.avg("stopped").alias("stop_rate"),
        )
    )
