"""Reports on conditions, interventions and study designs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studymart.functions.studies import (
    has_status,
    is_active,
    known_enrollment,
    is_stopped_early,
    total_enrollment,
)
from studymart.operators.baskets import (
    count_cooccurring_items,
    find_cooccurring_pairs,
    top_cooccurring_items,
)
from studymart.operators.joins import skew_join
from studymart.operators.statistics import exact_median
from studymart.sources.scratch import materialize

DESIGN_ATTRIBUTES = ("study_type", "allocation", "masking", "primary_purpose")


def summarize_conditions(
    conditions: DataFrame,
    studies: DataFrame,
    study_conditions: DataFrame,
    study_sponsors: DataFrame,
) -> DataFrame:
    """Summarize known studies per condition: total and active counts, stop rate, median enrollment, lead sponsors."""
    outcomes = studies.select(
        "study_key",
        is_active().alias("active"),
        is_stopped_early().alias("stopped"),
        has_status("COMPLETED").alias("completed"),
        known_enrollment().alias("enrollment"),
    )
    links = study_conditions.select("study_key", "condition_key").distinct()
    condition_studies = materialize(skew_join(links, outcomes, "study_key"))
    study_stats = condition_studies.groupBy("condition_key").agg(
        F.count("*").alias("studies"),
        F.count_if("active").alias("active_studies"),
        F.expr(
            "try_divide(count_if(stopped), count_if(stopped OR completed)) AS stop_rate"
        ),
    )
    median_enrollments = exact_median(
        condition_studies, "condition_key", "enrollment"
    ).withColumnRenamed("median", "median_enrollment")
    lead_sponsor_counts = count_cooccurring_items(
        condition_studies.selectExpr("study_key AS basket", "condition_key AS subject"),
        study_sponsors.filter("is_lead").selectExpr(
            "study_key AS basket", "sponsor_key AS item"
        ),
    ).toDF("condition_key", "lead_sponsors")
    result = conditions.select("condition_key", "condition_name")
    for measures in (study_stats, median_enrollments, lead_sponsor_counts):
        result = result.join(measures, "condition_key", "left")
    return result.fillna(0, ["studies", "active_studies", "lead_sponsors"])


def rank_top_interventions(
    conditions: DataFrame,
    interventions: DataFrame,
    study_conditions: DataFrame,
    study_interventions: DataFrame,
    k: int = 5,
) -> DataFrame:
    """Return the top ``k`` known interventions per known condition by study count, breaking ties by lowest key."""
    matched_links = skew_join(
        study_interventions,
        interventions.select("intervention_key"),
        "intervention_key",
        "left_semi",
    )
    items = materialize(
        matched_links.selectExpr(
            "study_key AS basket", "intervention_key AS item"
        ).distinct()
    )
    subjects = materialize(
        study_conditions.selectExpr(
            "study_key AS basket", "condition_key AS subject"
        ).distinct()
    )
    ranked = top_cooccurring_items(subjects, items, k).toDF(
        "condition_key", "place", "intervention_key", "studies"
    )
    enriched = skew_join(
        ranked.join(conditions, "condition_key"), interventions, "intervention_key"
    )
    return enriched.select(
        "condition_key",
        "place",
        "condition_name",
        "intervention_key",
        "intervention_type",
        "intervention_name",
        "studies",
    )


def find_intervention_pairs(study_interventions: DataFrame) -> DataFrame:
    """Find intervention pairs that co-occur in at least two studies. ``lift`` is observed over expected frequency."""
    items = materialize(
        study_interventions.selectExpr(
            "study_key AS basket", "intervention_key AS item"
        ).distinct()
    )
    total_studies = items.agg(F.count_distinct("basket")).scalar()
    return find_cooccurring_pairs(items).select(
        F.col("item_a").alias("intervention_a"),
        F.col("item_b").alias("intervention_b"),
        F.col("together").alias("studies_both"),
        F.col("baskets_a").alias("studies_a"),
        F.col("baskets_b").alias("studies_b"),
        (
            F.expr("double(together)")
            * total_studies
            / F.expr("double(baskets_a) * baskets_b")
        ).alias("lift"),
    )


def build_design_cube(studies: DataFrame) -> DataFrame:
    """Aggregate study counts and enrollment for every combination and subtotal of the design attributes.

    ``totalled`` is the grouping ID: a bit is set per rolled-up attribute, distinguishing subtotals from null values.
    """
    # Pre-aggregate to the finest grain, because the cube expands each input row 16 times.
    pre_aggregated = studies.groupBy(*DESIGN_ATTRIBUTES).agg(
        F.count("*").alias("studies"),
        F.count_if(is_active()).alias("active_studies"),
        total_enrollment().alias("total_enrollment"),
    )
    measures = pre_aggregated.columns[len(DESIGN_ATTRIBUTES) :]
    cube = pre_aggregated.cube(*DESIGN_ATTRIBUTES).agg(
        F.grouping_id().cast("int").alias("totalled"),
        *(F.sum(name).alias(name) for name in measures)
    )
    return cube.select("totalled", *DESIGN_ATTRIBUTES, *measures)
