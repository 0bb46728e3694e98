"""Staging jobs on a data folder. Jobs that write tables use ``output``, which defaults to a new shared folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studymart.model import tables
from studymart.model.documents import POSITION_COLUMNS
from studymart.model.tables import STAGING_TABLES, LOAD_TIMESTAMP
from studymart.operators.rows import union_all
from studymart.sources.folders import output_folder, is_local_mode, unique_suffix
from studymart.sources.inputs import DataFolder, Staging
from studymart.sources.jdbc import Database
from studymart.staging import mentions
from studymart.staging.area import StagingArea, open_staging
from studymart.staging.database import StagingDatabase
from studymart.staging.normalize import extract_age_limits, normalize

JDBC_URL_SETTING = "spark.studymart.jdbc.url"


def flatten_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten studies into staging rows, keeping the first occurrence of each study per load."""
    return normalize(DataFolder(spark, data_dir).shards(), tables.STUDIES)


def normalize_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated sponsor organizations per load, keeping the first mention."""
    return normalize(DataFolder(spark, data_dir).shards(), tables.SPONSORS)


def normalize_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated conditions per load."""
    return normalize(DataFolder(spark, data_dir).shards(), tables.CONDITIONS)


def normalize_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated interventions per load, keeping the first mention's description."""
    return normalize(DataFolder(spark, data_dir).shards(), tables.INTERVENTIONS)


def normalize_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated sites per load, keeping the first mention's address and coordinates."""
    return normalize(DataFolder(spark, data_dir).shards(), tables.SITES)


def link_study_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each load's studies to their sponsors, with one row per role."""
    return normalize(DataFolder(spark, data_dir).shards(), tables.STUDY_SPONSORS)


def link_study_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each load's studies to their conditions."""
    return normalize(DataFolder(spark, data_dir).shards(), tables.STUDY_CONDITIONS)


def link_study_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each load's studies to their interventions."""
    return normalize(DataFolder(spark, data_dir).shards(), tables.STUDY_INTERVENTIONS)


def link_study_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each load's studies to their sites."""
    return normalize(DataFolder(spark, data_dir).shards(), tables.STUDY_SITES)


def sponsor_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sponsor mentions with positions, including collaborators a load drops when no lead is named."""
    documents = mentions.get_documents_with_id(DataFolder(spark, data_dir).shards())
    mentions_df = mentions.extract_sponsor_mentions(
        documents, require_lead=False
    ).withColumn("role", mentions.sponsor_role())
    columns = (
        "list_position",
        "nct_id",
        "role",
        "sponsor_name",
        "sponsor_class",
        "has_named_lead",
    )
    return mentions_df.select(*POSITION_COLUMNS, *columns).distinct()


def age_limits_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert age limits to years, to show where ignoring the unit puts a study in the wrong age group."""
    return extract_age_limits(DataFolder(spark, data_dir).shards())


def transform_and_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all ingest dates into the nine staging tables and return the row counts per load."""
    area = StagingArea(output_folder(spark, output))
    area.load_documents(DataFolder(spark, data_dir).shards())
    return area.row_counts()


def control_totals(staging: Staging) -> DataFrame:
    """Return the row count, null count and key range per table and load, for reconciling copies of staging."""
    table_dfs = []
    for table in STAGING_TABLES:
        null_count_expr = " + ".join(
            f"int({column} IS NULL)" for column in table.columns
        )
        df = staging.staged(table)
        columns = (
            f"'{table.name}' AS table_name",
            LOAD_TIMESTAMP,
            f"{table.key} AS key",
            f"{null_count_expr} AS nulls",
        )
        table_dfs.append(df.selectExpr(*columns))
    return (
        union_all(table_dfs)
        .groupBy("table_name", LOAD_TIMESTAMP)
        .agg(
            F.count("*").alias("row_count"),
            F.sum("nulls").alias("null_cells"),
            F.min("key").alias("min_key"),
            F.max("key").alias("max_key"),
        )
    )


def load_staging_database(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Append the staging tables to a relational database and return its control totals after the load.

    The JDBC URL comes from ``url`` or the ``spark.studymart.jdbc.url`` setting. In local mode both may be omitted,
    in which case the job creates an in-memory Derby database visible only to the current process.
    """
    url = url or spark.conf.get(JDBC_URL_SETTING, None)
    if url is None:
        if not is_local_mode(spark):
            raise ValueError(
                f"Set {JDBC_URL_SETTING} to a database that all executors can reach"
            )
        url = f"jdbc:derby:memory:staging_{unique_suffix()};create=true"
    source = open_staging(spark, data_dir)
    target = StagingDatabase(Database(spark, url))
    target.append({table: source.staged(table) for table in STAGING_TABLES})
    return control_totals(target)
