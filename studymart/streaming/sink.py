"""Upsert micro-batches into Parquet tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studymart.concurrency import map_concurrently
from studymart.operators.rows import first_per_key
from studymart.sources.batches import BATCH, Batch, BatchFolder, read_batches
from studymart.sources.folders import Folder

# Reduces rows from multiple batches to one row per key. Must be idempotent, since a batch may be replayed.
MergeFunction = Callable[[DataFrame], DataFrame]

_CONSOLIDATED = "consolidated"


def make_keep_latest_merge(*keys: str) -> MergeFunction:
    """Return a merge function for streaming aggregation output that keeps the latest row for each key."""
    return lambda df: first_per_key(df, keys, [F.desc(BATCH)])


class UpsertSink:
    """Merge-on-read sink that commits each micro-batch to all of its tables together.

    Rewriting a large table for every small batch would dominate the run time, so batches are appended and merged
    on read. Write cost therefore scales with batch size rather than table size. Once there are more than
    ``consolidate_after`` live batches, they are compacted into a new base snapshot.
    """

    def __init__(
        self,
        root: Folder,
        merge_functions: Mapping[str, MergeFunction],
        consolidate_after: int = 32,
    ):
        self._batches = BatchFolder(root)
        self._merges = merge_functions
        self._consolidate_after = consolidate_after

    def upsert(self, tables: Mapping[str, DataFrame]) -> None:
        """Publish one batch. ``tables`` must contain a DataFrame with unique keys for every table in the sink."""
        self._publish(tables, labels=[])
        if len(self._live_batches()) > self._consolidate_after:
            self._publish(
                {table_name: self.read(table_name) for table_name in self._merges},
                labels=[_CONSOLIDATED],
            )

    def read(self, table_name: str) -> DataFrame:
        batches = self._live_batches()
        if not batches:
            raise FileNotFoundError(f"No batch has reached {self._batches.root.path}")
        df = read_batches(table_name, batches)
        return (df if len(batches) == 1 else self._merges[table_name](df)).drop(BATCH)

    def unused_folders(self) -> list[str]:
        return self._batches.unused_folders(self._live_batches())

    def _publish(self, tables: Mapping[str, DataFrame], labels: list[str]) -> None:
        with self._batches.new_batch(labels) as batch:
            map_concurrently(
                batch.root.spark,
                list(self._merges),
                lambda table_name: batch.write(table_name, tables[table_name]),
            )

    def _live_batches(self) -> list[Batch]:
        batches = self._batches.published()
        snapshot_index = max(
            (
                index
                for index, batch in enumerate(batches)
                if _CONSOLIDATED in batch.labels
            ),
            default=0,
        )
        return batches[snapshot_index:]
