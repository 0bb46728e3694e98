"""Ingestion jobs over a data folder. Jobs that persist tables write to ``output``, or to a new shared folder by default."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studymart.functions.columns import is_present
from studymart.ingest import audit, changes, drift
from studymart.ingest.compaction import CompactedDocumentStore, compact_folders
from studymart.ingest.landing import LandingZone
from studymart.ingest.pages import ACCEPTED, validated_documents
from studymart.ingest.shards import Field, read_day, select_fields, write_shards
from studymart.model.documents import (
    ID_PATH,
    PAGE_COLUMNS,
    POSITION_COLUMNS,
    PROTOCOL_PATH,
)
from studymart.sources.batches import OverwriteTable
from studymart.sources.folders import output_folder
from studymart.sources.inputs import DataFolder

_NCT_ID = f"{PROTOCOL_PATH}.{ID_PATH}"
_LOCATIONS = f"{PROTOCOL_PATH}.contactsLocationsModule.locations"

DOCUMENTS_PER_SHARD = 1_000

DESIGN_FIELDS = {
    "nct_id": Field(ID_PATH),
    "overall_status": Field("statusModule.overallStatus", "UNKNOWN"),
    "enrollment_count": Field("designModule.enrollmentInfo.count"),
    "masking": Field("designModule.designInfo.maskingInfo.masking", "NONE"),
    "has_dmc": Field("oversightModule.oversightHasDmc"),
    "time_perspective": Field("designModule.designInfo.timePerspective", "UNKNOWN"),
}


def summarize_shards(shards: DataFrame) -> DataFrame:
    """Select each shard row's position, next page token and a few identifying document fields."""
    return shards.select(
        *POSITION_COLUMNS,
        "next_page_token",
        F.col(_NCT_ID).alias("nct_id"),
        F.col(f"{PROTOCOL_PATH}.identificationModule.briefTitle").alias("brief_title"),
        F.col(f"{PROTOCOL_PATH}.designModule.enrollmentInfo.count").alias(
            "enrollment_count"
        ),
        F.array_size(_LOCATIONS).alias("location_count"),
    )


def extract_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the fetched pages to the landing zone as shards and summarize the current shard rows."""
    landing_zone = LandingZone(output_folder(spark, output))
    landing_zone.land(DataFolder(spark, data_dir).replies())
    return summarize_shards(landing_zone.shards())


def validate_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the fetched documents, write them partitioned by validation outcome, and return the outcomes."""
    documents = validated_documents(DataFolder(spark, data_dir).replies()).select(
        *POSITION_COLUMNS, "studies", "outcome"
    )
    stored = OverwriteTable(output_folder(spark, output)).replace(
        documents, partition_by=["outcome"]
    )
    return stored.select(
        *POSITION_COLUMNS,
        "outcome",
        F.when(F.col("outcome") == ACCEPTED, F.col(_NCT_ID)).alias("nct_id"),
    )


def compact_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents as date-partitioned shards, compact them, and return per-page control totals of the result."""
    root = output_folder(spark, output)
    shard_root = output_folder(spark)
    write_shards(DataFolder(spark, data_dir).shards(), shard_root, DOCUMENTS_PER_SHARD)
    compacted = CompactedDocumentStore(root)
    compact_folders(shard_root, compacted)
    return (
        compacted.read()
        .groupBy(*PAGE_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("row_in_page").alias("distinct_positions"),
            F.count_if(is_present(_NCT_ID)).alias("rows_with_id"),
            F.count("next_page_token").alias("rows_with_token"),
            F.coalesce(F.sum(F.array_size(_LOCATIONS)), F.lit(0)).alias(
                "location_entries"
            ),
        )
    )


def scan_run_date(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2025, 10, 5),
    fields: Mapping[str, Field] = DESIGN_FIELDS,
) -> DataFrame:
    """Write date-partitioned shards, then read the given fields for ``run_date``, using defaults for missing paths."""
    root = output_folder(spark)
    write_shards(DataFolder(spark, data_dir).shards(), root)
    return select_fields(read_day(root, run_date), fields)


def page_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each day's extraction for missing pages, duplicate pages and breaks in the page token chain."""
    return audit.audit_page_sequence(DataFolder(spark, data_dir).replies())


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages that are missing or failed on every attempt, for the fetcher to retry."""
    return audit.find_failed_pages(DataFolder(spark, data_dir).replies())


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the JSON paths and types in each day's pages to detect schema drift in the source."""
    return drift.profile_json_paths(DataFolder(spark, data_dir).replies())


def daily_study_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the studies added, removed or changed on each ingest date."""
    return changes.diff_daily_snapshots(DataFolder(spark, data_dir).shards())
