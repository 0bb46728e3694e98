"""Helpers for running vectorized code in Spark tasks on chunks of bounded size."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studymart.llm.arrays import mark_run_starts, lengths_to_offsets
from studymart.llm.frames import exclude_column_names
from studymart.sources.executors import ship_library

CHUNK_BYTES = 1 << 20
# Fan-in for the tree aggregation of partial sums: each level reduces the task count by this factor.
SUM_FAN_IN = 32

Columns = Mapping[str, object]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``size`` bytes or list elements in ``column``. Rows are never split, however long."""
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        starts = np.flatnonzero(
            mark_run_starts(
                lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // size
            )
        )
        for start, count in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, count)
            if size > CHUNK_BYTES:
                # Arrow's memory pool would otherwise retain freed memory, which numpy cannot reuse.
                pa.default_memory_pool().release_unused()


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Convert lists, numpy arrays or Arrow arrays to a record batch with exactly the given schema."""

    def to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.RecordBatch.from_arrays(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def parse_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. Every column mapping it yields becomes an output batch."""
    ship_library(rows.sparkSession)
    arrow_schema = parse_arrow_schema(schema)
    return rows.mapInArrow(
        lambda batches: (
            to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def add_columns(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size_column: str = "text",
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` returns for each chunk of rows, replacing existing columns of the same name."""
    ship_library(rows.sparkSession)
    added_schema = StructType.fromDDL(schema)
    arrow_schema = parse_arrow_schema(schema)
    retained_names = set(exclude_column_names(rows.columns, added_schema.names))
    retained_indices = [
        i for i, name in enumerate(rows.columns) if name in retained_names
    ]

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, size_column, chunk_size):
            retained = chunk.select(retained_indices)
            added = to_record_batch(func(chunk), arrow_schema)
            yield pa.RecordBatch.from_arrays(
                retained.columns + added.columns,
                retained.schema.names + added.schema.names,
            )

    # Spark resolves the input columns by name, which fails for names containing a dot.
    sanitized = rows.toDF(
        *(
            name if name.isidentifier() else f"_{i}"
            for i, name in enumerate(rows.columns)
        )
    )
    return sanitized.mapInArrow(
        append_columns,
        StructType([rows.schema[i] for i in retained_indices] + added_schema.fields),
    )


def sum_over_partitions(
    rows: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], np.ndarray], length: int
) -> np.ndarray:
    """Compute one vector of doubles per partition and return their sum. Only the total is collected to the driver.

    The width and depth of the aggregation tree scale with the session's shuffle partition count.
    """

    def compute_partial_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        vector = func(batches)
        if vector.any():
            yield {"vector": [vector.astype(np.float64).tobytes()]}

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        vectors = (
            np.frombuffer(vector.as_py())
            for batch in batches
            for vector in batch["vector"]
        )
        total = sum(vectors, np.zeros(length))
        if total.any():
            yield {"vector": [total.tobytes()]}

    sums = map_batches(rows, compute_partial_sum, "vector binary")
    group_count = max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // SUM_FAN_IN,
        SUM_FAN_IN,
    )
    while group_count > 1:
        repartitioned = sums.withColumn(
            "group", F.spark_partition_id() % group_count
        ).repartition("group")
        sums = map_batches(repartitioned, merge_sums, "vector binary")
        group_count = math.ceil(group_count / SUM_FAN_IN)
    total = map_batches(sums.repartition(1), merge_sums, "vector binary").collect()
    return np.frombuffer(total[0].vector) if total else np.zeros(length)
