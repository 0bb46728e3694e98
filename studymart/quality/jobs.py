"""Data quality jobs on a data folder. Each ``check_`` job returns violations, so an empty result means it passed."""

from pyspark.sql import DataFrame, SparkSession

from studymart.marts.jobs import RUN_TIME
from studymart.marts.star import build_mart_rows, read_current
from studymart.model import tables
from studymart.model.tables import LINKS, STAGING_TABLES, Table
from studymart.quality import checks, declared, rules
from studymart.quality.completeness import compute_completeness
from studymart.sources.batches import OverwriteTable
from studymart.sources.folders import output_folder
from studymart.sources.inputs import DataFolder
from studymart.staging.area import open_staging


def _build_mart_tables(
    spark: SparkSession, data_dir: str, *sources: Table
) -> checks.Tables:
    staging = open_staging(spark, data_dir)
    return {table.mart: build_mart_rows(staging, table, RUN_TIME) for table in sources}


def quality_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all declared checks on the marts and write the failure count for each."""
    report_df = checks.build_check_report(
        _build_mart_tables(spark, data_dir, *STAGING_TABLES), declared.MART_CHECKS
    )
    return OverwriteTable(output_folder(spark, output)).replace(report_df)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dimension rows with a null in a required column."""
    marts = _build_mart_tables(
        spark, data_dir, tables.STUDIES, tables.SPONSORS, tables.INTERVENTIONS
    )
    return checks.find_null_rows(marts, declared.REQUIRED_VALUES)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate natural keys (registry IDs and names) in the dimensions."""
    marts = _build_mart_tables(
        spark, data_dir, tables.STUDIES, tables.SPONSORS, tables.CONDITIONS
    )
    violations_df = checks.find_violations(marts, declared.NATURAL_KEYS)
    return violations_df.selectExpr(
        "model", "column_name", "values[0] AS repeated_value", "n_records"
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categorical values that are not among their column's accepted values."""
    violations_df = checks.find_violations(
        _build_mart_tables(spark, data_dir, tables.STUDIES, tables.SPONSORS),
        declared.REGISTRY_CATEGORIES,
    )
    return violations_df.selectExpr(
        "model", "column_name", "values[0] AS bad_value", "n_records"
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan fact rows whose study or entity foreign key has no match in its dimension."""
    return checks.find_orphan_rows(
        _build_mart_tables(spark, data_dir, *STAGING_TABLES), declared.FOREIGN_KEYS
    )


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (study, entity) pairs that appear under more than one key in a link fact table."""
    marts = _build_mart_tables(
        spark, data_dir, *(link for link in LINKS if link is not tables.STUDY_SPONSORS)
    )
    violations_df = checks.find_violations(marts, declared.UNIQUE_PAIRS)
    return violations_df.selectExpr(
        "model", "values[0] AS study_key", "values[1] AS entity_key", "n_records"
    )


def check_cardinality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return studies with an invalid number of lead sponsors, conditions or interventions."""
    sources = (
        tables.STUDIES,
        tables.STUDY_SPONSORS,
        tables.STUDY_CONDITIONS,
        tables.STUDY_INTERVENTIONS,
    )
    return rules.find_cardinality_violations(*read_current(spark, data_dir, *sources))


def check_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged surrogate keys that do not match the hash recomputed from their row."""
    return rules.find_surrogate_key_mismatches(open_staging(spark, data_dir))


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each staging column's completeness per load, to detect fields the source stopped sending."""
    return compute_completeness(open_staging(spark, data_dir))


def entity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sponsors, interventions and sites with conflicting attributes in the raw documents."""
    return rules.find_conflicting_mentions(DataFolder(spark, data_dir).shards())
