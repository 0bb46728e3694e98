"""Compact each day's many small shards into a few large files."""

from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studymart.ingest.alignment import read_aligned
from studymart.ingest.shards import get_day_folder, list_stored_days
from studymart.model.documents import SHARD_SCHEMA
from studymart.sources.batches import BATCH, Batch, BatchFolder, read_batches
from studymart.sources.folders import Folder

_DOCUMENTS_TABLE = "documents"

# At 1-2 KB per compressed document, a full file is a few hundred megabytes.
DOCUMENTS_PER_FILE = 250_000


class CompactedDocumentStore:
    """Store for compacted documents. Each date partition is read from the latest compaction batch that covers it."""

    def __init__(self, root: Folder):
        self._batches = BatchFolder(root)

    def days(self) -> list[date]:
        return sorted(map(date.fromisoformat, self._batches.labels()))

    def origins(self) -> dict[date, str]:
        """Return the origin recorded at compaction for each day that has one."""
        metadata_by_day = {
            date.fromisoformat(day): batch.notes
            for day, batch in self._batch_of_each_day().items()
        }
        return {
            day: origin
            for day, metadata in metadata_by_day.items()
            if (origin := metadata.get("origin"))
        }

    def replace(
        self,
        shards_df: DataFrame,
        days: Sequence[date] = (),
        rows_per_file: int = DOCUMENTS_PER_FILE,
        origin: str | None = None,
    ) -> None:
        """Overwrite whole date partitions with the given shard rows, unmodified.

        Partitions listed in ``days`` are replaced even if they have no input rows. Rebalancing coalesces a small
        partition into one task and splits a large one across many. ``origin`` identifies the source of the rows.
        """
        with self._batches.new_batch() as batch:
            batch.write(
                _DOCUMENTS_TABLE,
                shards_df.hint("rebalance", "ingest_date"),
                ["ingest_date"],
                rows_per_file,
            )
            batch.labels = sorted(
                day.isoformat()
                for day in {*days, *list_stored_days(batch.folder(_DOCUMENTS_TABLE))}
            )
            batch.notes["origin"] = origin

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the rows for the given days, or for all days by default."""
        batch_by_day = self._batch_of_each_day()
        if days is not None:
            batch_by_day = {
                label: batch
                for label, batch in batch_by_day.items()
                if date.fromisoformat(label) in days
            }
        if not batch_by_day:
            return self._batches.root.spark.createDataFrame([], SHARD_SCHEMA)
        batches = {batch.name: batch for batch in batch_by_day.values()}
        is_current = F.concat_ws("/", BATCH, "ingest_date").isin(
            [f"{batch.name}/{day}" for day, batch in batch_by_day.items()]
        )
        return (
            read_batches(_DOCUMENTS_TABLE, list(batches.values()))
            .filter(is_current)
            .drop(BATCH)
        )

    def unused_folders(self) -> list[str]:
        return self._batches.unused_folders(self._batch_of_each_day().values())

    def _batch_of_each_day(self) -> dict[str, Batch]:
        return {
            label: batch
            for batch in self._batches.published()
            for label in batch.labels
        }


def compact_folders(
    shard_root: Folder,
    target: CompactedDocumentStore,
    days: Sequence[date] | None = None,
    schema: StructType | None = None,
) -> None:
    """Compact all date partitions under ``shard_root``, or only the given ``days``. Source shards are not deleted.

    Non-Parquet files are ignored, and a folder without shards is a no-op. Schemas are merged to keep every field
    of every shard; conflicting field types fail the compaction unless a ``schema`` is provided to cast the
    shards to.
    """
    folders = [
        get_day_folder(shard_root, day)
        for day in list_stored_days(shard_root)
        if days is None or day in days
    ]
    if not folders:
        return
    if schema is not None:
        target.replace(read_aligned(shard_root, schema, folders))
        return
    reader = shard_root.spark.read.option("basePath", shard_root.path)
    try:
        shards_df = reader.parquet(
            *(folder.path for folder in folders),
            mergeSchema=True,
            pathGlobFilter="*.parquet",
        )
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return
        raise
    target.replace(shards_df)
