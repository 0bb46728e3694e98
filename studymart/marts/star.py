"""Dimensions and link facts derived from staging, where a key is repeated for every load that included it."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studymart.functions.ages import age_group
from studymart.functions.dates import end_of_day, parse_partial_date, stamp_literal
from studymart.functions.studies import enrollment_category, is_active
from studymart.model.tables import SITES, LOAD_TIMESTAMP, STUDIES, Table
from studymart.model.types import TIMESTAMP
from studymart.operators.rows import first_per_key
from studymart.sources.batches import BATCH
from studymart.sources.inputs import Staging
from studymart.staging.area import open_staging

# The columns of the study dimension, in table order.
STUDY_DIMENSION_COLUMNS = """
    study_key nct_id brief_title official_title acronym brief_summary detailed_description
    overall_status why_stopped is_active
    start_date start_date_type completion_date completion_date_type
    primary_completion_date primary_completion_date_type source_last_updated_date source_last_updated_date_type
    start_date_parsed completion_date_parsed
    study_type allocation intervention_model primary_purpose masking masking_description
    patient_registry target_duration enrollment_count enrollment_category
    healthy_volunteers sex minimum_age_years maximum_age_years age_group
    has_expanded_access has_dmc dbt_created_at dbt_updated_at etl_created_at
""".split()

# When a DataFrame spans several runs, this column holds the day of the run that processes each row.
RUN_DAY_COLUMN = "run_day"


def newest_first(staged: DataFrame) -> list[Column]:
    """Return a sort order by descending load timestamp, with ties going to the batch published last."""
    return [F.desc(name) for name in (LOAD_TIMESTAMP, BATCH) if name in staged.columns]


def get_latest_rows(staged: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the row from the latest load."""
    return first_per_key(staged, [key], newest_first(staged)).drop(BATCH)


def get_current_rows(staging: Staging, table: Table) -> DataFrame:
    return get_latest_rows(staging.staged(table), table.key)


def read_current(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read the latest rows of the given staging tables from a data folder or staging area."""
    staging = open_staging(spark, data_dir)
    return [get_current_rows(staging, table) for table in tables]


@dataclass(frozen=True)
class StagingAsOf:
    """A point-in-time view of staging as of the end of ``day``."""

    staging: Staging
    day: date

    def staged(self, table: Table) -> DataFrame:
        return self.staging.staged(table).filter(
            F.col(LOAD_TIMESTAMP) <= stamp_literal(end_of_day(self.day))
        )


@dataclass(frozen=True)
class StagingByRun:
    """A view of staging as of the last run, with each row's first eligible run in ``RUN_DAY_COLUMN``.

    ``days`` must be in ascending order.
    """

    staging: Staging
    days: Sequence[date]

    def staged(self, table: Table) -> DataFrame:
        eligible_days = (
            F.when(F.col(LOAD_TIMESTAMP) <= stamp_literal(end_of_day(day)), F.lit(day))
            for day in self.days
        )
        return (
            StagingAsOf(self.staging, self.days[-1])
            .staged(table)
            .withColumn(RUN_DAY_COLUMN, F.coalesce(*eligible_days))
        )


@dataclass(frozen=True)
class SchemaOnlyStaging:
    """An empty view of staging that exposes the schema without scanning data."""

    staging: Staging

    def staged(self, table: Table) -> DataFrame:
        return self.staging.staged(table).limit(0)


def build_study_dimension(
    studies: DataFrame, run_time: datetime, full_dates: bool = False
) -> DataFrame:
    """Add the attributes that reports group by. Only ``YYYY-MM`` dates are parsed, unless ``full_dates`` is set.

    If ``RUN_DAY_COLUMN`` is present, it is kept, and audit timestamps use midnight of that day instead of ``run_time``.
    """
    run_columns = [RUN_DAY_COLUMN] if RUN_DAY_COLUMN in studies.columns else []
    run_ts = (
        F.col(RUN_DAY_COLUMN).cast(TIMESTAMP)
        if run_columns
        else stamp_literal(run_time)
    )
    derived = {
        "is_active": is_active(),
        "start_date_parsed": parse_partial_date("start_date", full_dates),
        "completion_date_parsed": parse_partial_date("completion_date", full_dates),
        "enrollment_category": enrollment_category(),
        "age_group": age_group("minimum_age_years", "maximum_age_years"),
        **dict.fromkeys(["dbt_created_at", "dbt_updated_at"], run_ts),
    }
    return studies.withColumns(derived).selectExpr(
        *STUDY_DIMENSION_COLUMNS, *run_columns
    )


def build_site_dimension(sites: DataFrame, coordinates: bool = False) -> DataFrame:
    renamed = sites.withColumnRenamed("state", "site_state")
    return renamed if coordinates else renamed.drop("latitude", "longitude")


def build_mart_rows(staging: Staging, table: Table, run_time: datetime) -> DataFrame:
    """Build the full dimension or link fact for a staging table."""
    return conform_to_mart(get_current_rows(staging, table), table, run_time)


def conform_to_mart(rows: DataFrame, table: Table, run_time: datetime) -> DataFrame:
    """Conform staging rows to their mart's schema. For rows that already conform, only the run time is updated."""
    if table is STUDIES:
        return build_study_dimension(rows, run_time)
    return build_site_dimension(rows) if table is SITES else rows
