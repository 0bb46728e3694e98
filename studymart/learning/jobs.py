"""Machine learning jobs over a data folder or staging area. Supervised jobs log their test metric."""

from pyspark.sql import DataFrame, SparkSession

from studymart.learning.intervention_types import predict_intervention_types
from studymart.learning.outcomes import (
    predict_durations,
    predict_early_stop_risks,
    build_context_features,
)
from studymart.learning.site_choices import suggest_sites
from studymart.learning.therapeutic_areas import AREA_COUNT, assign_therapeutic_areas
from studymart.marts.star import read_current
from studymart.model.tables import (
    CONDITIONS,
    INTERVENTIONS,
    SITES,
    SPONSORS,
    STUDIES,
    STUDY_CONDITIONS,
    STUDY_INTERVENTIONS,
    STUDY_SITES,
    STUDY_SPONSORS,
)


def _load_studies_and_context(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    studies, *context_tables = read_current(
        spark, data_dir, STUDIES, SPONSORS, STUDY_SPONSORS, STUDY_SITES
    )
    return studies, build_context_features(*context_tables)


def predict_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every study's risk of being stopped early."""
    return predict_early_stop_risks(
        *_load_studies_and_context(spark, data_dir)
    ).reported()


def predict_study_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each study's duration in months."""
    return predict_durations(*_load_studies_and_context(spark, data_dir)).reported()


def fill_intervention_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a type for every intervention, for imputing types missing from the registry."""
    return predict_intervention_types(
        *read_current(spark, data_dir, INTERVENTIONS)
    ).reported()


def recommend_sites(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Recommend sites that each lead sponsor has not used yet."""
    return suggest_sites(
        *read_current(spark, data_dir, STUDY_SPONSORS, STUDY_SITES, SITES), count
    )


def group_conditions(
    spark: SparkSession, data_dir: str, area_count: int = AREA_COUNT
) -> DataFrame:
    """Cluster the free-text conditions into therapeutic areas."""
    source_tables = (CONDITIONS, STUDY_CONDITIONS, STUDY_INTERVENTIONS)
    return assign_therapeutic_areas(
        *read_current(spark, data_dir, *source_tables), area_count
    )
