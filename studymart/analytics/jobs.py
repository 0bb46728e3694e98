"""Reporting jobs on the staging tables of a data folder or staging area."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from studymart.analytics import (
    changes,
    eligibility,
    geography,
    profiles,
    research,
    sketches,
    sponsors,
    timelines,
)
from studymart.marts.jobs import RUN_TIME
from studymart.marts.star import read_current, build_site_dimension
from studymart.model.tables import (
    CONDITIONS,
    INTERVENTIONS,
    LINKS,
    SITES,
    SPONSORS,
    STAGING_TABLES,
    STUDIES,
    STUDY_CONDITIONS,
    STUDY_INTERVENTIONS,
    STUDY_SITES,
    STUDY_SPONSORS,
)
from studymart.sources.batches import OverwriteTable
from studymart.sources.folders import output_folder
from studymart.staging.area import open_staging


def study_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build validity periods for each study's status and enrollment from the load history."""
    return changes.build_study_versions(open_staging(spark, data_dir).staged(STUDIES))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions from one load day to the next."""
    return changes.count_status_transitions(
        open_staging(spark, data_dir).staged(STUDIES)
    )


def enrollment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute study counts and total enrollment per study type and load day."""
    return changes.compute_daily_enrollment(
        open_staging(spark, data_dir).staged(STUDIES)
    )


def completion_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each study's completion date has moved since it was first loaded."""
    return changes.summarize_completion_changes(
        open_staging(spark, data_dir).staged(STUDIES)
    )


def site_activation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count study site activations per load day and country."""
    link_loads = open_staging(spark, data_dir).staged(STUDY_SITES)
    return changes.count_site_activations(
        link_loads, *read_current(spark, data_dir, SITES)
    )


def stale_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List links that were removed from the registry but remain in the fact tables."""
    facts = dict(zip(LINKS, read_current(spark, data_dir, *LINKS)))
    return changes.find_stale_links(
        open_staging(spark, data_dir).staged(STUDIES), facts
    )


def start_completion_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count study starts and completions per quarter."""
    return timelines.count_quarterly_starts_and_completions(
        *read_current(spark, data_dir, STUDIES)
    )


def running_studies_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count running studies per country and month."""
    return timelines.count_running_studies_by_country(
        *read_current(spark, data_dir, STUDIES, STUDY_SITES, SITES)
    )


def site_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrent studies at each site."""
    return timelines.compute_peak_site_loads(
        *read_current(spark, data_dir, STUDIES, STUDY_SITES)
    )


def overdue_studies(
    spark: SparkSession, data_dir: str, as_of: date = RUN_TIME.date()
) -> DataFrame:
    """List active studies whose status is probably stale and therefore inflates activity counts."""
    return timelines.find_overdue_studies(
        *read_current(spark, data_dir, STUDIES), as_of
    )


def sponsor_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each sponsor's studies, outcomes, enrollment, conditions and sites."""
    sources = (SPONSORS, STUDIES, STUDY_SPONSORS, STUDY_CONDITIONS, STUDY_SITES)
    return sponsors.summarize_portfolios(*read_current(spark, data_dir, *sources))


def sponsor_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each lead sponsor works with each collaborator."""
    return sponsors.summarize_partnerships(
        *read_current(spark, data_dir, STUDY_SPONSORS)
    )


def sponsor_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sponsors into networks connected by shared studies."""
    return sponsors.find_sponsor_networks(
        *read_current(spark, data_dir, STUDY_SPONSORS)
    )


def sponsor_influence(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Score sponsors by PageRank on the collaboration graph."""
    return sponsors.compute_sponsor_pagerank(
        *read_current(spark, data_dir, STUDY_SPONSORS), iterations
    )


def condition_landscape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the research on each condition."""
    return research.summarize_conditions(
        *read_current(
            spark, data_dir, CONDITIONS, STUDIES, STUDY_CONDITIONS, STUDY_SPONSORS
        )
    )


def top_interventions_per_condition(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Rank the interventions tested most often for each condition."""
    sources = (CONDITIONS, INTERVENTIONS, STUDY_CONDITIONS, STUDY_INTERVENTIONS)
    return research.rank_top_interventions(
        *read_current(spark, data_dir, *sources), count
    )


def combination_therapies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the interventions that are repeatedly tested together."""
    return research.find_intervention_pairs(
        *read_current(spark, data_dir, STUDY_INTERVENTIONS)
    )


def eligibility_criteria_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse eligibility text into criteria and report study counts and the early-stop rate for each."""
    return eligibility.summarize_criteria_usage(*read_current(spark, data_dir, STUDIES))


def study_design_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of study counts and enrollment by type, allocation, masking and purpose."""
    return research.build_design_cube(*read_current(spark, data_dir, STUDIES))


def _load_site_study_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    sites, study_sites, studies = read_current(
        spark, data_dir, SITES, STUDY_SITES, STUDIES
    )
    return build_site_dimension(sites, coordinates=True), study_sites, studies


def site_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sites and studies per city, state and country."""
    return geography.rollup_sites_by_location(*_load_site_study_tables(spark, data_dir))


def underserved_regions(
    spark: SparkSession, data_dir: str, threshold: int = 5
) -> DataFrame:
    """Flag one-degree grid cells that have sites but few recruiting studies nearby."""
    return geography.build_recruiting_grid(
        *_load_site_study_tables(spark, data_dir), threshold
    )


def nearest_active_sites(
    spark: SparkSession, data_dir: str, count: int = 3, radius_km: float = 50.0
) -> DataFrame:
    """Find each site's nearest neighbours among sites with an active study."""
    return geography.find_nearest_active_sites(
        *_load_site_study_tables(spark, data_dir), count, radius_km
    )


def site_hubs(spark: SparkSession, data_dir: str, radius_km: float = 10.0) -> DataFrame:
    """Cluster neighbouring sites into research hubs by their coordinates."""
    return geography.find_site_hubs(
        *read_current(spark, data_dir, SITES, STUDY_SITES), radius_km
    )


def export_study_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the export in ``output`` with one denormalized row per study and return the result."""
    tables = dict(zip(STAGING_TABLES, read_current(spark, data_dir, *STAGING_TABLES)))
    return OverwriteTable(output_folder(spark, output)).replace(
        profiles.build_study_profiles(tables)
    )


def approx_country_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write sketches per country and month to ``output``, then merge them to estimate distinct studies and sites."""
    link_loads = open_staging(spark, data_dir).staged(STUDY_SITES)
    reach_sketches = sketches.build_reach_sketches(
        link_loads, *read_current(spark, data_dir, SITES)
    )
    return sketches.merge_reach_sketches(
        OverwriteTable(output_folder(spark, output)).replace(reach_sketches)
    )


def approx_enrollment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate enrollment quantiles by study type and purpose."""
    return sketches.estimate_enrollment_quantiles(
        *read_current(spark, data_dir, STUDIES)
    )


def approx_frequent_sites(
    spark: SparkSession, data_dir: str, min_share: float = 0.003
) -> DataFrame:
    """Find the most frequent sites in each load, such as coordinating centres and placeholders."""
    return sketches.find_frequent_sites(
        open_staging(spark, data_dir).staged(STUDY_SITES), min_share
    )
