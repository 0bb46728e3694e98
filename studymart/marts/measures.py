"""Per-study measures not included in the snapshot."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studymart.functions.columns import is_present
from studymart.functions.studies import duration_months
from studymart.operators.joins import skew_join
from studymart.operators.rows import union_all


@dataclass(frozen=True)
class ComplexityWeights:
    sites: float = 1.0
    interventions: float = 1.0
    collaborators: float = 1.0

    def __post_init__(self):
        if (
            min(self.sites, self.interventions, self.collaborators) < 0
            or self.total <= 0
        ):
            raise ValueError(
                "Weights must not be negative, and at least one must be positive"
            )

    @property
    def total(self) -> float:
        return self.sites + self.interventions + self.collaborators


def compute_planned_durations(studies: DataFrame) -> DataFrame:
    """Compute each study's duration in calendar months, both from ``YYYY-MM`` dates only and from any valid dates."""
    return studies.select(
        "study_key",
        duration_months(full_dates=False).alias("planned_duration_months"),
        duration_months(full_dates=True).alias("duration_any_date_months"),
    )


def with_country(
    site_links: DataFrame, sites: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ``country`` of each row's site. Unknown sites and sites with a null or empty country do not match."""
    return skew_join(
        site_links,
        sites.filter(is_present("country")).select("site_key", "country"),
        "site_key",
        how,
    )


def compute_complexity(
    studies: DataFrame,
    sites: DataFrame,
    study_sites: DataFrame,
    study_interventions: DataFrame,
    study_sponsors: DataFrame,
    weights: ComplexityWeights = ComplexityWeights(),
) -> DataFrame:
    """Compute each study's country count and the weighted mean of its site, intervention and collaborator counts."""
    counts = (
        union_all(
            [
                with_country(study_sites, sites, "left"),
                study_interventions,
                study_sponsors,
            ]
        )
        .groupBy("study_key")
        .agg(
            F.count("site_key").alias("num_sites"),
            F.count("intervention_key").alias("num_interventions"),
            F.count_if("is_collaborator").alias("num_collaborators"),
            F.count_distinct("country").alias("country_count"),
        )
    )
    weighted_sum = (
        F.col("num_sites") * weights.sites
        + F.col("num_interventions") * weights.interventions
        + F.col("num_collaborators") * weights.collaborators
    )
    return (
        studies.select("study_key")
        .join(counts, "study_key", "left")
        .fillna(0)
        .withColumn("complexity_score", weighted_sum / weights.total)
    )
