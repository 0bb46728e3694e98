"""Batch small fixed-width records into packets for shuffling, since a Spark row is several times a record's size."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from studymart.llm.arrays import TextBatch, to_binary_array, mark_run_starts
from studymart.llm.tasks import Columns, parse_arrow_schema, to_record_batch
from studymart.sources.executors import ship_library

PACKET_SCHEMA = "address long, sender long, records binary"


def pack(records: np.ndarray, addresses: np.ndarray, sender: int = 0) -> Columns:
    """Serialize records into one packet per destination address, preserving input order within each packet."""
    order = np.argsort(addresses, kind="stable")
    starts = np.flatnonzero(mark_run_starts(addresses[order]))
    offsets = np.append(starts, len(records)) * records.itemsize
    return {
        "address": addresses[order[starts]].astype(np.int64),
        "sender": np.full(len(starts), sender),
        "records": to_binary_array(records.take(order), offsets),
    }


def unpack(
    packets: pa.Table, dtype: np.dtype, column: str = "records"
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize packets, returning all records and the sender of each."""
    payloads = TextBatch(packets[column])
    counts = np.diff(payloads.offsets) // dtype.itemsize
    return payloads.data.view(dtype), np.repeat(packets["sender"].to_numpy(), counts)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[int, pa.Table], Columns],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Group by an integer key and apply ``func`` to each group. The caller must ensure every group fits in memory."""
    ship_library(df.sparkSession)
    arrow_schema = parse_arrow_schema(schema)

    def process_group(keys, group):
        return pa.table(to_record_batch(func(keys[0].as_py(), group), arrow_schema))

    return df.groupBy(key).applyInArrow(process_group, schema)


def cogroup_packets(
    packets: DataFrame,
    df: DataFrame,
    key: str,
    func: Callable[[int, pa.Table, pa.Table], Columns],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Cogroup rows by ``key`` with packets by ``address``, and apply ``func`` to each cogroup."""
    ship_library(df.sparkSession)
    arrow_schema = parse_arrow_schema(schema)

    def process_cogroup(keys, group, group_packets):
        return pa.table(
            to_record_batch(func(keys[0].as_py(), group, group_packets), arrow_schema)
        )

    return (
        df.groupBy(key)
        .cogroup(packets.groupBy("address"))
        .applyInArrow(process_cogroup, schema)
    )
