"""Parquet staging area: nine append-only tables, with each load committed atomically across them."""

import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studymart.concurrency import map_concurrently
from studymart.functions.dates import start_of_day, stamp_literal
from studymart.model.documents import POSITION_COLUMNS
from studymart.model.tables import (
    ENTITIES,
    LINKS,
    STAGING_TABLES,
    LOAD_TIMESTAMP,
    Table,
)
from studymart.model.types import DATE, INT, LONG, TEXT, struct_type
from studymart.operators.rows import distinct_days, union_all
from studymart.sources.batches import BATCH, Batch, BatchFolder, read_batches
from studymart.sources.folders import Folder
from studymart.sources.inputs import DataFolder, Staging
from studymart.staging.mentions import has_study_id, get_documents_with_id
from studymart.staging.normalize import count_candidate_rows, normalize_with_positions

log = logging.getLogger(__name__)

_HISTORY_FILE = "history.txt"
_ORIGINS = "origins"
_LOAD_COUNTS_TABLE = "load_counts"
_SKIPPED_DOCUMENTS_TABLE = "skipped_documents"
_REPORT_SCHEMAS = {
    _LOAD_COUNTS_TABLE: struct_type(
        ingest_date=DATE,
        table_name=TEXT,
        rows_in=LONG,
        rows_loaded=LONG,
        duplicates=LONG,
        min_key=TEXT,
        max_key=TEXT,
    ),
    _SKIPPED_DOCUMENTS_TABLE: struct_type(
        ingest_date=DATE, page_no=LONG, row_in_page=INT
    ),
}


class StagingArea:
    """Commits loads atomically across all nine tables, skipping committed loads unless a reload is requested.

    Tables are partitioned by load timestamp, so filters on it benefit from partition pruning.
    """

    def __init__(self, root: Folder):
        self._spark = root.spark
        self._root = root
        self._batches = BatchFolder(root)

    def exists(self) -> bool:
        return self._history() is not None or self._batches.newest() is not None

    def adopt_history(self, data_dir: str) -> None:
        """Register a data folder's staging tables as historical loads. They are read in place, not copied."""
        registered_location = self._history()
        location = Folder(self._spark, data_dir).qualified()
        if registered_location is None:
            self._root.create_text(_HISTORY_FILE, location)
        elif registered_location != location:
            raise ValueError(
                f"{self._root.path} already has its history in {registered_location}"
            )

    def loads(self) -> set[datetime]:
        """Return the timestamps of the loads committed to this staging area."""
        return {datetime.fromisoformat(label) for label in self._batches.labels()}

    def origins(self) -> dict[date, str]:
        """Return the recorded origin for each ingest date that has one."""
        batch_origins = (
            batch.notes.get(_ORIGINS, {}) for batch in self._batches.published()
        )
        return {
            date.fromisoformat(day): origin
            for origins in batch_origins
            for day, origin in origins.items()
        }

    def reload_count(self) -> int:
        """Return the number of loads superseded by a reload. Incremental refreshes do not detect reloads."""
        return len(self._replaced_loads())

    def staged(self, table: Table) -> DataFrame:
        """Return committed rows. The extra ``batch`` column breaks ties on key and load timestamp; null is oldest."""
        history_path = self._history()
        dfs = (
            []
            if history_path is None
            else [DataFolder(self._spark, history_path).staged(table)]
        )
        if batches := self._batches_with(table.name):
            dfs.append(self._in_force(table.name, batches, LOAD_TIMESTAMP))
        return union_all(dfs) if dfs else self._spark.createDataFrame([], table.schema)

    def append(
        self,
        tables: Mapping[Table, DataFrame],
        timestamps: Collection[datetime] | None = None,
    ) -> None:
        """Append already normalized rows for the given load timestamps, or for all loads in the input by default.

        Omitted tables receive no rows, and exact duplicates are dropped.
        """
        pending_loads = sorted(
            set(list_load_timestamps(tables) if timestamps is None else timestamps)
            - self.loads()
        )
        if not pending_loads:
            return
        is_pending = F.col(LOAD_TIMESTAMP).isin(*map(stamp_literal, pending_loads))
        pending_dfs = {
            table: df.filter(is_pending).select(table.columns).distinct()
            for table, df in tables.items()
        }
        with self._batches.new_batch(
            timestamp.isoformat() for timestamp in pending_loads
        ) as batch:
            # Write entities before links, so even readers that ignore commit markers never see orphan links.
            for group in (ENTITIES, LINKS):
                to_write = [table for table in group if table in pending_dfs]
                map_concurrently(
                    self._spark,
                    to_write,
                    lambda table: _write_table(batch, table, pending_dfs[table]),
                )

    def load_documents(
        self,
        shards: DataFrame,
        ingest_dates: Sequence[date] | None = None,
        require_lead: bool = True,
        origins: Mapping[date, str] | None = None,
        reload: bool = False,
    ) -> None:
        """Normalize documents and commit one load per ingest date, covering all dates by default.

        Dates already loaded are skipped, or fully replaced if ``reload`` is set. The same commit includes row counts,
        the positions of documents without an ID, and ``origins``, which records the source of each date.
        """
        existing_loads = set() if reload else self.loads()
        ingest_dates = (
            distinct_days(shards, "ingest_date")
            if ingest_dates is None
            else ingest_dates
        )
        ingest_dates = [
            day for day in ingest_dates if start_of_day(day) not in existing_loads
        ]
        if not ingest_dates:
            return
        shards = shards.filter(F.col("ingest_date").isin(ingest_dates))
        documents = get_documents_with_id(shards)
        timestamps = [start_of_day(day) for day in ingest_dates]
        with self._batches.new_batch(
            timestamp.isoformat() for timestamp in timestamps
        ) as batch:
            map_concurrently(
                self._spark,
                STAGING_TABLES,
                lambda table: _write_table(
                    batch,
                    table,
                    normalize_with_positions(documents, table, require_lead),
                ),
            )
            reports = {
                _LOAD_COUNTS_TABLE: _compute_load_counts(
                    batch, timestamps, count_candidate_rows(documents, require_lead)
                ),
                _SKIPPED_DOCUMENTS_TABLE: shards.filter(~has_study_id()).select(
                    *POSITION_COLUMNS
                ),
            }
            map_concurrently(
                self._spark,
                list(reports),
                lambda name: batch.write(name, reports[name]),
            )
            batch.notes[_ORIGINS] = {
                day.isoformat(): origin
                for day, origin in (origins or {}).items()
                if day in ingest_dates
            }
        log.info("Loaded %s into staging", ", ".join(map(str, ingest_dates)))

    def row_counts(self) -> DataFrame:
        """Return candidate and loaded row counts and the key range, per ingest date and table."""
        return self._report(_LOAD_COUNTS_TABLE)

    def skipped_documents(self) -> DataFrame:
        """Return the positions of documents skipped because they have no study ID."""
        return self._report(_SKIPPED_DOCUMENTS_TABLE)

    def unused_folders(self) -> list[str]:
        return self._batches.unused_folders()

    def _history(self) -> str | None:
        return (
            self._root.read_text(_HISTORY_FILE)
            if (self._root / _HISTORY_FILE).exists()
            else None
        )

    def _report(self, name: str) -> DataFrame:
        batches = self._batches_with(name)
        if not batches:
            return self._spark.createDataFrame([], _REPORT_SCHEMAS[name])
        return self._in_force(name, batches, "ingest_date").drop(BATCH)

    def _in_force(
        self, table: str, batches: Sequence[Batch], load_column: str
    ) -> DataFrame:
        df = read_batches(table, batches)
        superseded_keys = [
            f"('{name}', TIMESTAMP_NTZ '{timestamp}')"
            for name, timestamp in self._replaced_loads()
        ]
        load_key = f"({BATCH}, cast({load_column} AS timestamp_ntz))"
        return (
            df.filter(f"{load_key} NOT IN ({', '.join(superseded_keys)})")
            if superseded_keys
            else df
        )

    def _replaced_loads(self) -> list[tuple[str, str]]:
        loads = [
            (batch.name, timestamp)
            for batch in self._batches.published()
            for timestamp in batch.labels
        ]
        latest_batch_by_timestamp = {timestamp: name for name, timestamp in loads}
        return [
            (name, timestamp)
            for name, timestamp in loads
            if name != latest_batch_by_timestamp[timestamp]
        ]

    def _batches_with(self, table: str) -> list[Batch]:
        return [batch for batch in self._batches.published() if table in batch.schemas]


def open_staging(spark: SparkSession, path: str) -> Staging:
    """Open the staging area at ``path``, falling back to the data folder's staging tables if none exists."""
    area = StagingArea(Folder(spark, path))
    return area if area.exists() else DataFolder(spark, path)


def list_load_timestamps(tables: Mapping[Table, DataFrame]) -> list[datetime]:
    """Return the distinct load timestamps across all tables, oldest first. Only one row per load is collected."""
    timestamps_df = union_all(
        df.select(LOAD_TIMESTAMP) for df in tables.values()
    ).distinct()
    return sorted(timestamp for (timestamp,) in timestamps_df.collect())


def _write_table(batch: Batch, table: Table, df: DataFrame) -> None:
    batch.write(table.name, df.select(table.columns), partition_by=[LOAD_TIMESTAMP])


def _compute_load_counts(
    batch: Batch, timestamps: Sequence[datetime], candidate_counts: DataFrame
) -> DataFrame:
    loaded_key_dfs = (
        batch.read(table.name).selectExpr(
            LOAD_TIMESTAMP, f"'{table.name}' AS table_name", f"{table.key} AS key"
        )
        for table in STAGING_TABLES
    )
    load_table_spine_df = (
        batch.root.spark.range(1)
        .select(
            F.explode(F.array(*map(stamp_literal, timestamps))).alias(LOAD_TIMESTAMP)
        )
        .withColumn(
            "table_name", F.explode(F.lit([table.name for table in STAGING_TABLES]))
        )
    )
    rows_in = F.coalesce(F.sum("rows_in"), F.lit(0))
    return (
        union_all([*loaded_key_dfs, candidate_counts, load_table_spine_df])
        .groupBy(F.col(LOAD_TIMESTAMP).cast("date").alias("ingest_date"), "table_name")
        .agg(
            rows_in.alias("rows_in"),
            F.count("key").alias("rows_loaded"),
            (rows_in - F.count("key")).alias("duplicates"),
            F.min("key").alias("min_key"),
            F.max("key").alias("max_key"),
        )
    )
