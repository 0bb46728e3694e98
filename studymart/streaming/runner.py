"""Helpers for configuring and running checkpointed streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from studymart.sources.folders import Folder

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INPUT_BYTES_PER_STATE_PARTITION = 128 * 2**20
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def estimate_state_partitions(spark: SparkSession, input_bytes: int = 0) -> int:
    """Return a state partition count: one per core, more for large inputs, capped at the session's shuffle partitions.

    AQE cannot coalesce state partitions, and each one writes several files per batch regardless of its size.
    """
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        input_bytes // _INPUT_BYTES_PER_STATE_PARTITION,
    )
    return min(target_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))


def create_stateful_session(
    spark: SparkSession, state_partitions: int, large_state: bool = False
) -> SparkSession:
    """Create a session for a stateful stream, copying the caller's config and overriding the state store settings.

    With ``large_state``, state is stored in RocksDB instead of on the heap. The partition count and state store
    provider cannot be changed for a checkpoint after its first run.
    """
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value and (
            spark.conf.isModifiable(key) or not key.startswith("spark.")
        ):
            session.conf.set(key, value)
    for key, value in {
        _SHUFFLE_PARTITIONS_KEY: state_partitions,
        **(_ROCKSDB_STATE_CONFIG if large_state else {}),
    }.items():
        session.conf.set(key, value)
    return session


def run_stream(
    stream: DataFrame,
    checkpoint: Folder,
    process_batch: Callable[[DataFrame], None],
    trigger_interval: str | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch of new or updated rows, resuming from the checkpoint.

    By default, this returns once all available input is processed. With a ``trigger_interval`` such as
    ``"1 minute"``, it keeps polling until the query is stopped. An interrupted batch is replayed by the next run,
    so ``process_batch`` must be idempotent.
    """
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint.path)
        .trigger(**trigger)
    )
    query = writer.foreachBatch(lambda batch_df, _: process_batch(batch_df)).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
