"""Plain shard folders, ``<root>/ingest_date=<day>/*.parquet``, as any producer can write them."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from studymart.functions.columns import get_nested_field
from studymart.model.documents import PROTOCOL_PATH, SHARD_SCHEMA
from studymart.sources.batches import MAX_ROWS_PER_FILE
from studymart.sources.folders import Folder

_DAY_PREFIX = "ingest_date="


@dataclass(frozen=True)
class Field:
    """A dotted path into the document, with a default value for when the path is missing."""

    path: str
    default: Any = None


def get_day_folder(root: Folder, day: date) -> Folder:
    return root / f"{_DAY_PREFIX}{day.isoformat()}"


def list_stored_days(root: Folder) -> list[date]:
    return [
        date.fromisoformat(name.removeprefix(_DAY_PREFIX))
        for name in root.names()
        if name.startswith(_DAY_PREFIX)
    ]


def write_shards(
    df: DataFrame, root: Folder, rows_per_file: int = MAX_ROWS_PER_FILE
) -> None:
    """Append the rows as Parquet, partitioned by ingest date."""
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        root.path, mode="append", partitionBy="ingest_date"
    )


def read_day(root: Folder, day: date, schema: StructType = SHARD_SCHEMA) -> DataFrame:
    """Read one day's partition without listing the others. Return an empty DataFrame if it does not exist."""
    folder = get_day_folder(root, day)
    if not folder.is_folder():
        return root.spark.createDataFrame([], schema)
    return (
        root.spark.read.schema(schema)
        .option("basePath", root.path)
        .parquet(folder.path, pathGlobFilter="*.parquet")
    )


def select_fields(shards: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Select each row's position within its day and the given document fields. The scan reads only those leaf columns."""
    schema = shards.schema
    columns = (
        get_nested_field(schema, f"{PROTOCOL_PATH}.{field.path}", field.default).alias(
            name
        )
        for name, field in fields.items()
    )
    return shards.select("page_no", "row_in_page", *columns)
