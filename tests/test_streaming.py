"""Check that streaming results match a single batch run, given shuffled input and a restart after each input file."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from studymart.ingest.landing import LandingZone
from studymart.ingest.status import FAILURE, SUCCESS
from studymart.model.documents import API_RESPONSE_SCHEMA, SHARD_SCHEMA
from studymart.model.tables import STAGING_TABLES
from studymart.sources.inputs import API_RESPONSES, SHARDS, DataFolder
from studymart.specifications import load_specifications
from studymart.staging.normalize import normalize
from studymart.streaming import jobs
from studymart.streaming.extraction import ResumableExtraction
from studymart.streaming.runner import estimate_state_partitions
from studymart.streaming.sink import UpsertSink, make_keep_latest_merge
from studymart.streaming.staging import StreamingStagingStore
from tests.support import (
    assert_matches_sql,
    to_multiset,
    make_document,
    capture_spark_events,
    create_df,
    make_page_body,
    make_response,
    make_shard_rows,
    values,
    write_parquet,
)


def deliver_random_batches(
    source_dir: str, table: str, input_dir: Path, num_batches: int, overlap: int = 0
):
    """Write the table to ``input_dir`` in shuffled batches, yielding the directory path after each write.

    Each batch also contains ``overlap`` duplicate rows taken from the first batch.
    """
    arrow_table = pq.read_table(f"{source_dir}/{table}.parquet")
    shuffled_indices = random.Random(0).sample(
        range(len(arrow_table)), len(arrow_table)
    )
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True)
    for batch_index in range(num_batches):
        pq.write_table(
            arrow_table.take(
                shuffled_indices[batch_index::num_batches]
                + shuffled_indices[::num_batches][:overlap]
            ),
            table_dir / f"{batch_index}.parquet",
        )
        yield str(input_dir)


@pytest.mark.parametrize(
    ("job", "table", "overlap"),
    [
        (jobs.stream_fact_upsert, "stg_study_sites", 20),
        (jobs.stream_study_tracker, "stg_studies", 5),
        (jobs.stream_fetch_monitor, API_RESPONSES, 0),
    ],
)
def test_results_are_independent_of_input_order_and_restarts(
    spark, data_folders, tmp_path, job, table, overlap
):
    for input_dir in deliver_random_batches(
        data_folders["hostile"], table, tmp_path / "inbox", 3, overlap
    ):
        result_df = job(spark, input_dir, output=str(tmp_path / "output"))
    assert_matches_sql(
        result_df.columns,
        result_df.collect(),
        load_specifications()[job.__name__],
        data_folders["hostile"],
    )


def test_streaming_staging_matches_batch_load(spark, data_folders, folder, tmp_path):
    for input_dir in deliver_random_batches(
        data_folders["hostile"], SHARDS, tmp_path / "inbox", 2, overlap=10
    ):
        staging = StreamingStagingStore(folder / "staging")
        staging.run(DataFolder(spark, input_dir).stream(SHARDS))
    shards_df = DataFolder(spark, data_folders["hostile"]).shards()
    for table in STAGING_TABLES:
        assert to_multiset(staging.staged(table).collect()) == to_multiset(
            normalize(shards_df, table).collect()
        )


def test_edge_case_shards_are_cached_once_and_column_pruned_per_table(
    spark, folder, tmp_path
):
    rows = make_shard_rows(
        None,
        make_document(None),
        make_document(""),
        make_document("a", sites=["x"]),
        make_document("a", "LATER", ["y"]),
    )
    write_parquet(tmp_path / f"{SHARDS}.parquet/0.parquet", rows * 2, SHARD_SCHEMA)
    inputs = DataFolder(spark, str(tmp_path))
    staging = StreamingStagingStore(folder / "staging")
    events = capture_spark_events(
        spark, tmp_path, lambda: staging.run(inputs.stream(SHARDS))
    )
    for table in STAGING_TABLES:
        assert to_multiset(staging.staged(table).collect()) == to_multiset(
            normalize(inputs.shards(), table).collect()
        )

    # Allow three stages to populate and count the cache, plus two per table (before and after its shuffle).
    assert sum(
        event["Event"] == "SparkListenerStageSubmitted" for event in events
    ) <= 3 + 2 * len(STAGING_TABLES)
    plans = (
        event["physicalPlanDescription"]
        for event in events
        if event["Event"].endswith("SQLExecutionStart")
    )
    cache_scans = re.findall(r"\) InMemoryTableScan\nOutput \[.*", "".join(plans))
    assert sorted(scan.count("Module#") for scan in cache_scans) == [1] * 8 + [6]


class CrashAfterWriteHandler(LandingZone):
    """Landing zone that fails after writing a micro-batch, before the stream commits it to the checkpoint."""

    def land(self, responses_df):
        super().land(responses_df)
        raise OSError("made-up failure")


def test_resumed_extraction_lands_each_page_exactly_once(spark, folder, tmp_path):
    input_dir = tmp_path / f"{API_RESPONSES}.parquet"
    write_parquet(
        input_dir / "1.parquet",
        [make_response(9, 1, make_page_body(make_document("newer"), None, token="t"))],
        API_RESPONSE_SCHEMA,
    )
    stream_df = DataFolder(spark, str(tmp_path)).stream(
        API_RESPONSES, files_per_batch=1
    )
    interrupted = ResumableExtraction(
        CrashAfterWriteHandler(folder / "landing"), folder / "state"
    )
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        interrupted.run(stream_df)
    assert interrupted.log.status() == FAILURE

    write_parquet(
        input_dir / "2.parquet",
        [
            make_response(1, 1, make_page_body(make_document("older"))),
            make_response(2, 2, make_page_body()),
        ],
        API_RESPONSE_SCHEMA,
    )
    landing_zone = LandingZone(folder / "landing")
    for _ in range(2):
        resumed = ResumableExtraction(landing_zone, folder / "state")
        resumed.run(stream_df)
        assert resumed.log.status() == SUCCESS
        assert values(landing_zone.ledger(), "fetch_id") == [1, 2, 9]
    pages = values(
        landing_zone.pages(), "page_no", "fetch_id", "study_rows", "next_page_token"
    )
    assert pages == [(1, 9, 2, "t"), (2, 2, 0, None)]


def test_state_partitions_scale_with_input_without_changing_session_config(
    spark, configure, data_folders, tmp_path, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "5000"})
    cores = spark.sparkContext.defaultParallelism
    assert [
        estimate_state_partitions(spark, size) for size in (0, 2**37, 2**50)
    ] == [cores, 1024, 5000]
    with monkeypatch.context() as patch:
        patch.setattr(
            spark.conf,
            "set",
            lambda *setting: pytest.fail(f"The job changed {setting}"),
        )
        jobs.stream_study_tracker(
            spark, data_folders["hostile"], output=str(tmp_path), state_partitions=2
        )
    assert "RocksDB" in (tmp_path / "checkpoint/offsets/0").read_text()
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"


def test_compaction_limits_number_of_batches_merged_on_read(spark, folder):
    sink = UpsertSink(
        folder, {"rows": make_keep_latest_merge("key")}, consolidate_after=2
    )
    for rows in ([("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("c", 4)]):
        sink.upsert({"rows": create_df(spark, rows, "key string, value int")})
    assert values(sink.read("rows")) == [("a", 2), ("b", 1), ("c", 4)]
    assert len({Path(path).parent for path in sink.read("rows").inputFiles()}) == 2
    assert len(sink.unused_folders()) == 3
