"""Readers for fetcher archives with one file per page, laid out as ``<root>/<YYYY-MM-DD>/<page number>.<extension>``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studymart.ingest.alignment import conform_to_schema, scan_by_physical_schema
from studymart.ingest.pages import HTTP_OK, decode_documents
from studymart.model.documents import PROTOCOL_PATH, SHARD_SCHEMA
from studymart.model.types import TEXT, struct_type, get_type_at_path
from studymart.operators.rows import union_all
from studymart.sources.folders import Folder

_PAGE_PATH_PATTERN = r"(\d{4}-\d{2}-\d{2})(?:/(\d+)\.\w+|\.parquet)$"


def read_json_pages(root: Folder, streaming: bool = False) -> DataFrame:
    """Read responses from ``.json`` files that each contain one response body.

    A file's modification time is used as its fetch time and id, so an overwritten file counts as a later response for
    its page. Streaming reads do not detect overwritten files.
    """
    reader = root.spark.readStream if streaming else root.spark.read
    files = reader.text(
        root.path, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    modified_micros = F.unix_micros("_metadata.file_modification_time")
    return files.select(
        modified_micros.alias("fetch_id"),
        *_parse_page_path(),
        F.timestamp_add(
            "microsecond", modified_micros, F.expr("timestamp_ntz '1970-01-01'")
        ).alias("fetched_at"),
        F.lit(HTTP_OK).alias("http_status"),
        F.lit(None).cast(TEXT).alias("page_token"),
        F.col("value").alias("body"),
    )


def read_parquet_pages(root: Folder) -> DataFrame:
    """Read shard rows from ``.parquet`` files with ``studies`` and ``nextPageToken`` columns, tolerating schema drift.

    These files do not store row positions, so positions are derived from the file name and row index. A file
    whose name ends in ``<YYYY-MM-DD>.parquet`` holds a whole day and is treated as page 1. Protocol sections may be
    stored as JSON strings; invalid ones become null.
    """
    file_schema = struct_type(
        studies=SHARD_SCHEMA["studies"].dataType, nextPageToken=TEXT
    )
    columns = (
        *_parse_page_path(),
        F.col("_metadata.row_index").alias("row_in_page"),
        "studies",
        F.col("nextPageToken").alias("next_page_token"),
    )
    conformed_dfs = [
        conform_to_schema(_decode_protocol_sections(df.select(*columns)), SHARD_SCHEMA)
        for df in scan_by_physical_schema(root, file_schema)
    ]
    return (
        union_all(conformed_dfs)
        if conformed_dfs
        else root.spark.createDataFrame([], SHARD_SCHEMA)
    )


def _decode_protocol_sections(df: DataFrame) -> DataFrame:
    if get_type_at_path(df.schema, PROTOCOL_PATH) != TEXT:
        return df
    return decode_documents(df.withColumn("section", F.col(PROTOCOL_PATH)), "section")


def _parse_page_path() -> tuple[Column, Column]:
    path = F.col("_metadata.file_path")
    invalid_path_error = F.raise_error(
        F.concat(path, F.lit(" is not named <date>/<page number>"))
    )
    validated_path = F.when(path.rlike(_PAGE_PATH_PATTERN), path).otherwise(
        invalid_path_error
    )
    return (
        F.regexp_extract(validated_path, _PAGE_PATH_PATTERN, 1)
        .cast("date")
        .alias("ingest_date"),
        F.coalesce(
            F.regexp_extract(validated_path, _PAGE_PATH_PATTERN, 2).try_cast("bigint"),
            F.lit(1),
        ).alias("page_no"),
    )
