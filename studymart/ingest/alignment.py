"""Read Parquet shards with schema drift.

A scan with an explicit schema handles added, dropped or reordered fields, but not type changes, such as a count
stored as an integer in one shard and a double in the next. This module groups files by the physical types of the
declared fields, reads each group with its own types and then casts it. Only type differences create separate groups,
regardless of how many distinct schemas there are.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from studymart.operators.joins import skew_join
from studymart.operators.rows import union_all
from studymart.sources.executors import (
    arrow_can_open,
    resolve_arrow_location,
    ship_library,
)
from studymart.sources.folders import Folder
from studymart.sources.scratch import materialize

# A Parquet file ends with its metadata, the metadata's length as four little-endian bytes, and "PAR1".
_TRAILER_BYTES = 8


class SchemaConflictError(ValueError):
    """Raised when a shard stores a field with an incompatible type, such as a string instead of a struct."""


def read_aligned(
    root: Folder, schema: StructType, folders: Sequence[Folder] | None = None
) -> DataFrame:
    """Read the Parquet files under ``root``, or only under ``folders``, and conform them to ``schema``.

    Fields are matched by name at every nesting level. Missing fields become null and undeclared fields are dropped.
    """
    aligned_dfs = [
        conform_to_schema(df, schema)
        for df in scan_by_physical_schema(root, schema, folders)
    ]
    return (
        union_all(aligned_dfs)
        if aligned_dfs
        else root.spark.createDataFrame([], schema)
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    try:
        return df.to(schema)
    except AnalysisException as error:
        raise SchemaConflictError(
            f"{df.inputFiles()[0]} does not fit the schema: {error.getMessage()}"
        ) from error


def scan_by_physical_schema(
    root: Folder, schema: StructType, folders: Sequence[Folder] | None = None
) -> list[DataFrame]:
    """Return one DataFrame for each distinct physical schema of the declared fields.

    Parquet footers are read on the executors. A folder whose files share a physical schema is scanned with a single
    glob; files are listed individually only for folders with mixed schemas.
    """
    paths = [folder.path for folder in folders or [root]]
    listing_df = root.spark.read.load(
        paths, "binaryFile", pathGlobFilter="*.parquet", recursiveFileLookup=True
    )
    folder_glob = F.regexp_replace("path", "[^/]+$", "*.parquet").alias("folder")
    files_df = materialize(
        listing_df.select(
            "path", folder_glob, _get_physical_schema(root, schema).alias("stored")
        )
    )
    folder_schemas_df = files_df.groupBy("folder").agg(
        F.min("stored").alias("stored"), F.max("stored").alias("last")
    )
    uniform_df = folder_schemas_df.where("stored = last").select("stored", "folder")
    mixed_df = skew_join(
        files_df, uniform_df.select("folder"), "folder", "left_anti"
    ).select("stored", "path")
    paths_by_schema = defaultdict(list)
    for schema_json, location in uniform_df.union(mixed_df).toLocalIterator():
        paths_by_schema[schema_json].append(location)
    return [
        root.spark.read.schema(StructType.fromJson(json.loads(schema_json)))
        .option("basePath", root.path)
        .parquet(*locations)
        for schema_json, locations in sorted(paths_by_schema.items())
    ]


def _get_physical_schema(root: Folder, declared_schema: StructType) -> Column:
    """Return a file's physical types for the declared fields as JSON. Files only Spark can access are read in full."""
    ship_library(root.spark)

    def read_physical_schemas(files: pa.Array) -> pa.Array:
        file_schemas = (pa.struct(_read_schema(file.as_py())) for file in files)
        return pa.array(
            [
                _resolve_physical_type(declared_schema, fields).json()
                for fields in file_schemas
            ],
            pa.string(),
        )

    return F.arrow_udf(read_physical_schemas, "string")(
        "path"
        if arrow_can_open(root.qualified())
        else _extract_footer(F.col("content"))
    )


def _read_schema(location_or_footer: str | bytes) -> pa.Schema:
    if isinstance(location_or_footer, bytes):
        return pq.read_schema(pa.BufferReader(location_or_footer))
    file_system, path = resolve_arrow_location(location_or_footer)
    return pq.read_schema(path, filesystem=file_system)


def _resolve_physical_type(
    declared_type: DataType, arrow_type: pa.DataType
) -> DataType | None:
    """Return the Spark type to read a field as, or None if it is untyped, which is how writers store all-null fields."""
    if isinstance(declared_type, StructType) and pa.types.is_struct(arrow_type):
        children = {child.name: child.type for child in arrow_type}
        field_types = (
            (
                _resolve_physical_type(field.dataType, children[field.name])
                if field.name in children
                else field.dataType
            )
            for field in declared_type
        )
        fields = [
            StructField(name, dtype)
            for name, dtype in zip(declared_type.names, field_types)
            if dtype is not None
        ]
        return StructType(fields) if fields else None
    if isinstance(declared_type, ArrayType) and (
        pa.types.is_list(arrow_type) or pa.types.is_large_list(arrow_type)
    ):
        element_type = _resolve_physical_type(
            declared_type.elementType, arrow_type.value_type
        )
        return None if element_type is None else ArrayType(element_type)
    return (
        None
        if pa.types.is_null(arrow_type)
        else from_arrow_type(arrow_type, prefer_timestamp_ntz=True)
    )


def _extract_footer(content: Column) -> Column:
    big_endian = F.concat(*(F.substring(content, -5 - index, 1) for index in range(4)))
    footer_length = F.conv(F.hex(big_endian), 16, 10).cast("int") + _TRAILER_BYTES
    return F.substring(content, -footer_length, footer_length)
