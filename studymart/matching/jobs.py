"""Matching jobs that run on the staging tables of a data folder or staging area."""

from pyspark.sql import DataFrame, SparkSession

from studymart.marts.star import read_current
from studymart.matching.sites import group_sites
from studymart.matching.sponsors import group_sponsors
from studymart.matching.studies import find_similar_study_pairs
from studymart.model.tables import (
    SITES,
    SPONSORS,
    STUDY_CONDITIONS,
    STUDY_INTERVENTIONS,
    STUDY_SITES,
)


def resolve_sponsor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sponsor keys whose names are spelling variants of each other."""
    return group_sponsors(*read_current(spark, data_dir, SPONSORS))


def resolve_duplicate_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group site keys that refer to the same facility."""
    return group_sites(*read_current(spark, data_dir, SITES, STUDY_SITES))


def similar_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of studies with nearly the same interventions and conditions."""
    return find_similar_study_pairs(
        *read_current(spark, data_dir, STUDY_CONDITIONS, STUDY_INTERVENTIONS)
    )
