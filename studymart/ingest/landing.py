"""Landing zone that stores fetched pages as nested Parquet shards, partitioned by ingest date."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studymart.ingest.pages import (
    ACCEPTED,
    RESPONSE_KEY,
    decode_responses,
    get_latest_valid_responses,
    explode_page_elements,
    find_superseded_responses,
)
from studymart.ingest.shards import list_stored_days
from studymart.model.documents import POSITION_COLUMNS, SHARD_SCHEMA
from studymart.operators.joins import anti_join_keys
from studymart.operators.rows import distinct_days
from studymart.sources.batches import BATCH, BatchFolder, read_batches
from studymart.sources.folders import Folder

log = logging.getLogger(__name__)

_SHARDS_TABLE = "shards"
_LEDGER_TABLE = "replies"

_RESPONSE_DETAIL_COLUMNS = ("http_status", "problem", "study_count")

Days = Sequence[date] | None


class LandingZone:
    """Append-only shards, plus a ledger with one row per landed response.

    A page is replaced by landing a later valid response for it: readers use the ledger to filter out rows from
    superseded responses. Landing therefore never rewrites other pages, avoids shuffling the documents, and
    gives the same result regardless of the order in which responses arrive.

    Read methods cover all ingest dates unless ``days`` is given.
    """

    def __init__(self, root: Folder):
        self._batches = BatchFolder(root)

    def is_empty(self) -> bool:
        return self._batches.newest() is None

    def land(self, responses: DataFrame) -> None:
        """Decode and append the responses that are not yet in the ledger. Each body is parsed once.

        The input must be deduplicated. The number of invalid responses is logged, and :meth:`bad_replies` lists them.
        """
        if not self.is_empty():
            existing_keys = self.ledger(distinct_days(responses, "ingest_date")).select(
                *RESPONSE_KEY
            )
            responses = anti_join_keys(responses, existing_keys)
            if responses.isEmpty():
                return
        rows = explode_page_elements(decode_responses(responses)).select(
            *SHARD_SCHEMA.names, "outcome", "fetch_id", *_RESPONSE_DETAIL_COLUMNS
        )
        with self._batches.new_batch() as batch:
            batch.write(_SHARDS_TABLE, rows, partition_by=["ingest_date"])
            response_rows = batch.read(_SHARDS_TABLE).filter(
                "coalesce(row_in_page, 0) = 0"
            )
            ledger = response_rows.select(
                *RESPONSE_KEY, *_RESPONSE_DETAIL_COLUMNS, "next_page_token"
            )
            batch.write(_LEDGER_TABLE, ledger, partition_by=["ingest_date"])
            batch.labels = [
                day.isoformat() for day in list_stored_days(batch.folder(_LEDGER_TABLE))
            ]
        if (
            invalid_count := batch.read(_LEDGER_TABLE)
            .filter(F.isnotnull("problem"))
            .count()
        ):
            log.warning(
                "%d of the replies landed in %s are errors or have a bad body",
                invalid_count,
                batch.root.path,
            )

    def days(self) -> list[date]:
        """Return the ingest dates with at least one response, valid or not."""
        return sorted(map(date.fromisoformat, self._batches.labels()))

    def ledger(self, days: Days = None) -> DataFrame:
        """Return every landed response, valid or not."""
        return self._read(_LEDGER_TABLE, days)

    def bad_replies(self, days: Days = None) -> DataFrame:
        return (
            self.ledger(days)
            .filter(F.isnotnull("problem"))
            .select(*RESPONSE_KEY, "http_status", "problem")
        )

    def pages(self, days: Days = None) -> DataFrame:
        """Return the latest valid response for each page, with its stored row count as ``study_rows``."""
        row_counts = (
            self._study_rows(days)
            .groupBy(*RESPONSE_KEY)
            .agg(F.count("*").alias("study_rows"))
        )
        pages = get_latest_valid_responses(self.ledger(days)).join(
            row_counts, list(RESPONSE_KEY), "left"
        )
        return pages.select(*RESPONSE_KEY, "study_rows", "next_page_token").fillna(
            0, "study_rows"
        )

    def shards(self, days: Days = None) -> DataFrame:
        """Return one row per element of each page's latest valid response, including null and malformed elements."""
        return self._rows_in_force(days).select(*SHARD_SCHEMA.names)

    def rejects(self, days: Days = None) -> DataFrame:
        """Return the position and rejection reason of each element that failed validation."""
        return (
            self._rows_in_force(days)
            .filter(F.col("outcome") != ACCEPTED)
            .select(*POSITION_COLUMNS, "outcome")
        )

    def state(self) -> str:
        """Return the latest batch name as a watermark. Later watermarks sort after earlier ones."""
        return self._batches.newest().name

    def days_changed_since(self, watermarks: Mapping[date, str]) -> list[date]:
        """Return the given days that have a response landed after their watermark, without reading any table."""
        latest_batch_by_day = {
            label: batch.name
            for batch in self._batches.published()
            for label in batch.labels
        }
        return sorted(
            day
            for day, watermark in watermarks.items()
            if latest_batch_by_day.get(day.isoformat(), "") > watermark
        )

    def pages_since(self, watermarks: Mapping[date, str]) -> DataFrame:
        """Return the keys of the latest valid responses that were landed after their day's watermark."""
        days = self.days_changed_since(watermarks)
        watermark_by_day = F.map_from_arrays(
            F.lit(days).cast("array<date>"), F.lit([watermarks[day] for day in days])
        )
        latest_responses = get_latest_valid_responses(
            self._read_with_batch(_LEDGER_TABLE, days)
        )
        return latest_responses.filter(
            F.col(BATCH) > watermark_by_day[F.col("ingest_date")]
        ).select(*RESPONSE_KEY)

    def unused_folders(self) -> list[str]:
        return self._batches.unused_folders()

    def _rows_in_force(self, days: Days) -> DataFrame:
        return anti_join_keys(
            self._study_rows(days), find_superseded_responses(self.ledger(days))
        )

    def _study_rows(self, days: Days) -> DataFrame:
        return self._read(_SHARDS_TABLE, days).filter(F.isnotnull("row_in_page"))

    def _read(self, table: str, days: Days) -> DataFrame:
        return self._read_with_batch(table, days).drop(BATCH)

    def _read_with_batch(self, table: str, days: Days) -> DataFrame:
        if self.is_empty():
            raise FileNotFoundError(
                f"Nothing has been landed in {self._batches.root.path}"
            )
        batches = self._batches.published()
        if days is None:
            return read_batches(table, batches)
        # Prune other days' batches to avoid listing their files. If none match, read one to get the schema.
        matching_batches = [
            batch
            for batch in batches
            if any(day.isoformat() in batch.labels for day in days)
        ]
        return read_batches(table, matching_batches or batches[-1:]).filter(
            F.col("ingest_date").isin(list(days))
        )
