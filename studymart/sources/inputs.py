"""Readers for a data folder, which stores each registry table as a ``<name>.parquet`` file or directory."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from studymart.model.documents import API_RESPONSE_SCHEMA, SHARD_SCHEMA
from studymart.model.tables import STAGING_TABLES, Table
from studymart.model.types import DATE, TEXT, struct_type
from studymart.sources.folders import Folder

API_RESPONSES = "api_pages"
SHARDS = "raw_studies"
HOLIDAYS = "holidays"


def staged_name(table: Table) -> str:
    return f"stg_{table.name}"


SCHEMAS = {
    API_RESPONSES: API_RESPONSE_SCHEMA,
    SHARDS: SHARD_SCHEMA,
    HOLIDAYS: struct_type(holiday_date=DATE, holiday_name=TEXT),
    **{staged_name(table): table.schema for table in STAGING_TABLES},
}


class Staging(Protocol):
    """Read interface for the nine staging tables, backed by a data folder, a staging area or a database."""

    def staged(self, table: Table) -> DataFrame:
        """Return the table's rows from all committed loads."""


class DataFolder:
    """Reads each table with its declared schema, avoiding a file scan for schema inference."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Folder(spark, path)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._location(name).path)

    def replies(self) -> DataFrame:
        return self.read(API_RESPONSES)

    def shards(self) -> DataFrame:
        return self.read(SHARDS)

    def staged(self, table: Table) -> DataFrame:
        return self.read(staged_name(table))

    def size(self, name: str) -> int:
        return self._location(name).size()

    def stream(
        self,
        name: str,
        columns: Sequence[str] | None = None,
        files_per_batch: int = 10_000,
    ) -> DataFrame:
        """Read the table, or selected columns, as a file stream. Files must not change after they arrive."""
        schema = (
            SCHEMAS[name]
            if columns is None
            else StructType([SCHEMAS[name][column] for column in columns])
        )
        reader = self.spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        location = self._location(name)
        # The file stream source requires a directory or glob, so pass a single file as a glob matching only that file.
        return reader.parquet(
            location.path
            if location.is_folder()
            else (self._root / f"{{{name}}}.parquet").path
        )

    def _location(self, name: str) -> Folder:
        return self._root / f"{name}.parquet"
