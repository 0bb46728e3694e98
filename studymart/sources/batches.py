"""Atomic Parquet writes using commit markers.

Plain Parquet has no transactions: an overwrite deletes before it writes, and multiple tables commit
separately. Each write therefore goes to a new folder, and a commit marker written last makes it visible::

    <root>/<table>/batch=<name>/...     standard Spark Parquet output
    <root>/_published/<name>.json       commit marker: batch labels, notes and table schemas

A job that fails midway leaves uncommitted folders, which readers ignore. Data is never overwritten or
deleted, so concurrent reads are safe. Each root supports only one writer at a time.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from studymart.sources.folders import Folder, unique_suffix

# Partition column for the batch name. Batch names sort in commit order.
BATCH = "batch"

MAX_ROWS_PER_FILE = 5_000_000


@dataclass
class Batch:
    """Tables committed together. ``labels`` identify the data covered, such as dates, so reruns can skip it."""

    root: Folder
    name: str
    labels: list[str]
    schemas: dict[str, StructType] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def folder(self, table: str) -> Folder:
        return self.root / table / f"{BATCH}={self.name}"

    def write(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        max_rows_per_file: int = MAX_ROWS_PER_FILE,
    ) -> None:
        writer = rows.write.option("maxRecordsPerFile", max_rows_per_file)
        writer.parquet(self.folder(table).path, partitionBy=list(partition_by))
        self.schemas[table] = rows.schema

    def read(self, table: str) -> DataFrame:
        return read_batches(table, [self]).drop(BATCH)


def read_batches(table: str, batches: Sequence[Batch]) -> DataFrame:
    """Read a table from one or more batches, including the batch partition column.

    Schemas are merged: a column missing from a batch is null in that batch's rows.
    """
    merged_fields = {
        column.name: column for batch in batches for column in batch.schemas[table]
    }
    schema = StructType([*merged_fields.values(), StructField(BATCH, StringType())])
    root = batches[0].root
    reader = root.spark.read.schema(schema).option("basePath", (root / table).path)
    return reader.parquet(*(batch.folder(table).path for batch in batches)).selectExpr(
        *(f"`{name}`" for name in schema.names)
    )


class BatchFolder:
    """A folder of committed batches."""

    def __init__(self, root: Folder):
        self.root = root
        self._markers = root / "_published"
        self._read_so_far: dict[str, Batch] = {}

    def published(self) -> list[Batch]:
        """Return the committed batches, oldest first."""
        return [self._batch(name) for name in self._published_names()]

    def newest(self) -> Batch | None:
        names = self._published_names()
        return self._batch(names[-1]) if names else None

    def labels(self) -> set[str]:
        return {label for batch in self.published() for label in batch.labels}

    @contextmanager
    def new_batch(self, labels: Iterable[str] = ()) -> Iterator[Batch]:
        """Yield a new batch for writing, and commit it only if the block exits without an exception."""
        sequence_number = (
            max(
                (int(name.partition("-")[0]) for name in self._published_names()),
                default=0,
            )
            + 1
        )
        batch = Batch(
            self.root, f"{sequence_number:08d}-{unique_suffix()}", list(labels)
        )
        yield batch
        schemas = {table: schema.jsonValue() for table, schema in batch.schemas.items()}
        marker = {"labels": batch.labels, "schemas": schemas, "notes": batch.notes}
        self._markers.create_text(f"{batch.name}.json", json.dumps(marker))
        self._read_so_far[batch.name] = batch

    def unused_folders(self, in_use: Iterable[Batch] | None = None) -> list[str]:
        """Return the data folders of batches not in ``in_use``, which defaults to all committed batches.

        These folders are safe to delete while no job is reading or writing.
        """
        active_partitions = {
            f"{BATCH}={batch.name}"
            for batch in (self.published() if in_use is None else in_use)
        }
        return [
            (self.root / table / name).path
            for table in self.root.names()
            for name in (self.root / table).names()
            if name.startswith(f"{BATCH}=") and name not in active_partitions
        ]

    def _published_names(self) -> list[str]:
        return [
            name.removesuffix(".json")
            for name in self._markers.names()
            if name.endswith(".json")
        ]

    def _batch(self, name: str) -> Batch:
        if name not in self._read_so_far:
            marker = json.loads(self._markers.read_text(f"{name}.json"))
            schemas = {
                table: StructType.fromJson(schema)
                for table, schema in marker["schemas"].items()
            }
            self._read_so_far[name] = Batch(
                self.root, name, marker["labels"], schemas, marker.get("notes", {})
            )
        return self._read_so_far[name]


class OverwriteTable:
    """A table that is fully refreshed on every run. Readers see the latest committed version."""

    _ROWS = "rows"

    def __init__(self, root: Folder):
        self._versions = BatchFolder(root)

    def exists(self) -> bool:
        return self._versions.newest() is not None

    def read(self) -> DataFrame:
        version = self._versions.newest()
        if version is None:
            raise FileNotFoundError(
                f"No table has been written to {self._versions.root.path}"
            )
        return version.read(self._ROWS)

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``rows`` as a new version and read it back. The input may be derived from the previous version."""
        with self._versions.new_batch() as version:
            version.write(self._ROWS, rows, partition_by)
        return version.read(self._ROWS)

    def unused_folders(self) -> list[str]:
        return self._versions.unused_folders(self._versions.published()[-1:])
