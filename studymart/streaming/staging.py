"""Staging tables maintained incrementally from a stream of shards."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studymart.model.tables import STAGING_TABLES, Table
from studymart.sources.batches import BATCH
from studymart.sources.folders import Folder
from studymart.staging.mentions import get_documents_with_id
from studymart.staging.normalize import deduplicate, normalize_with_positions
from studymart.streaming.runner import run_stream
from studymart.streaming.sink import UpsertSink


class StreamingStagingStore:
    """Produces the same nine staging tables as the nightly load, regardless of shard arrival order or batching.

    Each entity row is stored with the source position of its mention, so deduplication keeps the earliest mention
    even if it arrives late.
    """

    def __init__(self, root: Folder):
        self._checkpoint = root / "checkpoint"
        self._sink = UpsertSink(
            root / "tables",
            {table.name: partial(_merge, table) for table in STAGING_TABLES},
        )

    def run(self, shards: DataFrame, trigger_interval: str | None = None) -> None:
        run_stream(
            get_documents_with_id(shards),
            self._checkpoint,
            self._load,
            trigger_interval,
        )

    def staged(self, table: Table) -> DataFrame:
        return self._sink.read(table.name).select(table.columns)

    def _load(self, documents: DataFrame) -> None:
        # Column pruning is not pushed down into a micro-batch, so cache it to avoid a full scan for each table.
        with _cache_by_module(documents) as cached_documents:
            self._sink.upsert(
                {
                    table.name: normalize_with_positions(cached_documents, table)
                    for table in STAGING_TABLES
                }
            )


@contextmanager
def _cache_by_module(documents: DataFrame) -> Iterator[DataFrame]:
    """Yield the documents, cached with one column per module because cache scans prune only top-level columns."""
    metadata_columns = documents.drop("document").columns
    modules = documents.select(*metadata_columns, "document.*").persist()
    try:
        # Materialize the cache first. Otherwise each concurrent table write would start its own stage to populate it.
        modules.count()
        yield modules.select(
            *metadata_columns,
            F.struct(*documents.schema["document"].dataType.names).alias("document")
        )
    finally:
        modules.unpersist()


def _merge(table: Table, rows: DataFrame) -> DataFrame:
    return deduplicate(rows.drop(BATCH), table)
