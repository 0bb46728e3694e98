"""Streaming ingestion and monitoring of API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studymart.ingest.landing import LandingZone
from studymart.ingest.pages import BAD_BODY, HTTP_ERROR, decode_responses
from studymart.ingest.status import RunLog
from studymart.sources.folders import Folder
from studymart.streaming.runner import run_stream

# The source API's rate limit, in requests per minute.
REQUEST_LIMIT = 50


class ResumableExtraction:
    """Writes a stream of API responses to the landing zone, storing its checkpoint and run status under ``state``.

    The checkpoint prevents a restart from rereading processed files. The landing zone's ledger prevents duplicate
    responses if a run stops between writing a batch and committing it.
    """

    def __init__(self, landing_zone: LandingZone, state: Folder):
        self._zone = landing_zone
        self._checkpoint = state / "checkpoint"
        self.log = RunLog(state / "status")

    def run(self, responses: DataFrame, trigger_interval: str | None = None) -> None:
        with self.log.run():
            run_stream(responses, self._checkpoint, self._zone.land, trigger_interval)


def aggregate_fetch_activity(
    responses: DataFrame, request_limit: int = REQUEST_LIMIT
) -> DataFrame:
    """Count responses, failures and studies per one-minute tumbling window, and flag windows over the rate limit.

    No watermark is set, so late responses are always counted. The state is only four counters per window.
    """
    problem = F.col("problem")
    return (
        decode_responses(responses)
        .groupBy(F.window("fetched_at", "1 minute").start.alias("minute_start"))
        .agg(
            F.count("*").alias("replies"),
            F.count_if(problem == HTTP_ERROR).alias("http_errors"),
            F.count_if(problem == BAD_BODY).alias("bad_bodies"),
            F.coalesce(F.sum("study_count"), F.lit(0)).alias("studies_received"),
        )
        .withColumn("over_limit", F.col("replies") > request_limit)
    )
