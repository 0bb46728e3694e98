"""Registry changes between loads. A ``*_loads`` argument is a staging table with the full load history."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studymart.functions.columns import is_distinct_from
from studymart.functions.dates import month_start
from studymart.functions.studies import is_active, known_enrollment, study_month
from studymart.marts.measures import with_country
from studymart.model.tables import LOAD_TIMESTAMP, Link
from studymart.operators.history import (
    forward_fill,
    get_daily_states,
    build_validity_periods,
)
from studymart.operators.joins import skew_join
from studymart.operators.rows import distinct_days, union_all


def build_study_versions(study_loads: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each study's status and enrollment, for point-in-time joins."""
    return build_validity_periods(
        study_loads, "study_key", LOAD_TIMESTAMP, ["overall_status", "enrollment_count"]
    )


def count_status_transitions(study_loads: DataFrame) -> DataFrame:
    """Count studies per status transition and load day, using only the last load of each day."""
    study_window = Window.partitionBy("study_key").orderBy("day")
    return (
        get_daily_states(study_loads, "study_key", LOAD_TIMESTAMP)
        .withColumns(
            {
                "from_status": F.lag("overall_status").over(study_window),
                "seen_before": F.lag("day").over(study_window),
            }
        )
        .filter(
            F.isnotnull("seen_before")
            & is_distinct_from("from_status", "overall_status")
        )
        .groupBy(
            F.col("day").alias("snapshot_date"),
            "from_status",
            F.col("overall_status").alias("to_status"),
        )
        .agg(F.count("*").alias("studies"))
    )


def compute_daily_enrollment(study_loads: DataFrame) -> DataFrame:
    """Compute study count, active study count and total enrollment per study type as of the end of each load day.

    Totals are running sums of deltas: a study's state is added on its load day and subtracted when it is superseded.
    This avoids generating a row per study per day.
    """
    days = distinct_days(study_loads, LOAD_TIMESTAMP)
    states = get_daily_states(study_loads, "study_key", LOAD_TIMESTAMP).select(
        "study_type",
        "day",
        F.lead("day")
        .over(Window.partitionBy("study_key").orderBy("day"))
        .alias("replaced_on"),
        F.lit(1).alias("studies"),
        is_active().cast("int").alias("active_studies"),
        F.coalesce(known_enrollment(), F.lit(0)).alias("total_enrollment"),
    )
    measures = ("studies", "active_studies", "total_enrollment")
    type_window = Window.partitionBy("study_type").orderBy("day")
    running_totals = (
        states.selectExpr(
            "study_type", "stack(2, day, 1, replaced_on, -1) AS (day, sign)", *measures
        )
        .filter(F.isnotnull("day"))
        .groupBy("study_type", "day")
        .agg(*(F.expr(f"sum(sign * {name}) AS {name}") for name in measures))
        .withColumns({name: F.sum(name).over(type_window) for name in measures})
    )
    enrollment_change = F.col("total_enrollment") - F.lag("total_enrollment").over(
        type_window
    )
    return (
        forward_fill(running_totals, ["study_type"], days)
        .filter("studies > 0")
        .select(
            F.col("day").alias("snapshot_date"),
            "study_type",
            *measures,
            enrollment_change.alias("enrollment_change"),
        )
    )


def summarize_completion_changes(study_loads: DataFrame) -> DataFrame:
    """Count postponements and advances of each study's completion month across loads, and compute the net slippage.

    Loads with a missing or invalid completion date are ignored.
    """
    valid_loads = study_loads.withColumn(
        "month", study_month("completion_date")
    ).filter(F.isnotnull("month"))
    month_delta = F.col("month") - F.lag("month").over(
        Window.partitionBy("study_key").orderBy("valid_from")
    )
    first_month = F.min_by("month", "valid_from")
    latest_month = F.max_by("month", "valid_from")
    return (
        build_validity_periods(valid_loads, "study_key", LOAD_TIMESTAMP, ["month"])
        .withColumn("move", month_delta)
        .groupBy("study_key")
        .agg(
            month_start(first_month).alias("first_completion"),
            month_start(latest_month).alias("current_completion"),
            (latest_month - first_month).alias("months_slipped"),
            F.expr("count_if(move > 0) AS postponements"),
            F.expr("count_if(move < 0) AS advances"),
            F.expr("max(valid_from) FILTER (WHERE move IS NOT NULL) AS last_moved_at"),
        )
    )


def count_site_activations(link_loads: DataFrame, sites: DataFrame) -> DataFrame:
    """Count new study-site links, their distinct studies, and first-seen sites per load day and country.

    Sites with an unknown country form a separate group.
    """
    activations = link_loads.groupBy("study_key", "site_key").agg(
        F.min(LOAD_TIMESTAMP).cast("date").alias("activation_date")
    )
    first_activations = with_country(
        activations.groupBy("site_key").agg(F.min("activation_date").alias("debut")),
        sites,
        "left",
    )
    return (
        skew_join(activations, first_activations, "site_key")
        .groupBy("activation_date", "country")
        .agg(
            F.count("*").alias("activations"),
            F.count_distinct("study_key").alias("studies"),
            F.expr(
                "count(DISTINCT if(debut = activation_date, site_key, NULL)) AS new_sites"
            ),
        )
        .withColumn(
            "cumulative_activations",
            F.sum("activations").over(
                Window.partitionBy("country").orderBy("activation_date")
            ),
        )
    )


def find_stale_links(
    study_loads: DataFrame, facts: Mapping[Link, DataFrame]
) -> DataFrame:
    """Find links that remain in the fact tables but are missing from later loads of their study."""
    links = union_all(
        fact_df.selectExpr(
            f"'{link.mart}' AS model",
            f"{link.key} AS link_key",
            "study_key",
            f"{link.entity.key} AS entity_key",
            f"{LOAD_TIMESTAMP} AS last_seen_at",
        )
        for link, fact_df in facts.items()
    )
    # collect_set is bounded: each study has at most one timestamp per load.
    load_timestamps = study_loads.groupBy("study_key").agg(
        F.collect_set(LOAD_TIMESTAMP).alias("stamps")
    )
    return (
        skew_join(links, load_timestamps, "study_key")
        .selectExpr(
            *links.columns,
            "array_min(filter(stamps, stamp -> stamp > last_seen_at)) AS missing_since",
        )
        .filter(F.isnotnull("missing_since"))
    )
