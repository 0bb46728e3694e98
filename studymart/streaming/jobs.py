"""Streaming jobs that read from a data folder.

Each job processes the available files and returns the stored result. When rerun with the same ``output``, it
resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studymart.marts.snapshots import count_links_per_study
from studymart.model.tables import LINKS, LOAD_TIMESTAMP, STUDIES, STUDY_SITES
from studymart.sources.folders import output_folder
from studymart.sources.inputs import API_RESPONSES, SHARDS, DataFolder, staged_name
from studymart.streaming.extraction import aggregate_fetch_activity
from studymart.streaming.runner import (
    estimate_state_partitions,
    create_stateful_session,
)
from studymart.streaming.staging import StreamingStagingStore
from studymart.streaming.tables import (
    StreamingAggregateTable,
    StreamingFactTable,
    track_status_changes,
)


def stream_staging_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally normalize shards into staging and return each load's studies with their link counts."""
    staging = StreamingStagingStore(output_folder(spark, output))
    staging.run(DataFolder(spark, data_dir).stream(SHARDS))
    join_keys = [STUDIES.key, LOAD_TIMESTAMP]
    measures = [link.measure for link in LINKS]
    link_counts = count_links_per_study(
        {link: staging.staged(link) for link in LINKS}, join_keys
    )
    return (
        staging.staged(STUDIES)
        .join(link_counts, join_keys, "left")
        .select(
            F.col(LOAD_TIMESTAMP).cast("date").alias("ingest_date"),
            STUDIES.key,
            "overall_status",
            *measures
        )
        .fillna(0, measures)
    )


def stream_fact_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally upsert staged study-site links into their fact table, including late-arriving rows."""
    fact_table = StreamingFactTable(output_folder(spark, output), STUDY_SITES)
    fact_table.run(DataFolder(spark, data_dir).stream(staged_name(STUDY_SITES)))
    return fact_table.read()


def stream_study_tracker(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Track each study's current status and status changes as staged rows arrive."""
    status_table = StreamingAggregateTable(output_folder(spark, output), STUDIES.key)
    source_name = staged_name(STUDIES)
    num_partitions = state_partitions or estimate_state_partitions(
        spark, DataFolder(spark, data_dir).size(source_name)
    )
    inputs = DataFolder(
        create_stateful_session(spark, num_partitions, large_state=True), data_dir
    )
    status_table.run(
        track_status_changes(
            inputs.stream(
                source_name, columns=[STUDIES.key, "overall_status", LOAD_TIMESTAMP]
            )
        )
    )
    return status_table.read()


def stream_fetch_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally count API responses, failures and studies per minute, and flag minutes over the rate limit."""
    activity_table = StreamingAggregateTable(
        output_folder(spark, output), "minute_start"
    )
    inputs = DataFolder(
        create_stateful_session(spark, estimate_state_partitions(spark)), data_dir
    )
    activity_table.run(aggregate_fetch_activity(inputs.stream(API_RESPONSES)))
    return activity_table.read()
