from pathlib import Path
from types import SimpleNamespace

import pytest

from studymart.sources.batches import BatchFolder, OverwriteTable, read_batches
from studymart.sources.folders import output_folder, shared_folder
from studymart.sources.scratch import materialize
from tests.support import with_executor_failure, values


def test_overwrite_can_read_from_same_table(spark, folder):
    table = OverwriteTable(folder)
    previous_df = table.replace(spark.range(3))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert values(OverwriteTable(folder).read()) == [10, 11, 12]
    assert values(previous_df) == [0, 1, 2]


def test_failed_overwrite_preserves_previous_version(spark, folder):
    table = OverwriteTable(folder)
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(with_executor_failure(spark.range(5)))
    assert values(table.read()) == [0, 1, 2]


def test_unused_folders_lists_all_but_current_version(spark, folder):
    table = OverwriteTable(folder)
    old_version, current_version = (
        Path(table.replace(spark.range(1)).inputFiles()[0]).parent.name
        for _ in range(2)
    )
    assert (
        [Path(path).name for path in table.unused_folders()]
        == [old_version]
        != [current_version]
    )


def test_reading_missing_table_raises(folder):
    with pytest.raises(FileNotFoundError):
        OverwriteTable(folder).read()


def test_batch_is_published_only_on_context_exit(spark, folder):
    with BatchFolder(folder).new_batch(["monday"]) as batch:
        batch.write("numbers", spark.range(2))
        assert BatchFolder(folder).published() == []
    assert BatchFolder(folder).labels() == {"monday"}


def test_read_batches_merges_schemas(spark, folder):
    batches = BatchFolder(folder)
    for df in (spark.range(1), spark.range(1, 2).selectExpr("id", "'new' AS note")):
        with batches.new_batch() as batch:
            batch.write("numbers", df)
    assert values(read_batches("numbers", batches.published()), "id", "note") == [
        (0, None),
        (1, "new"),
    ]


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(2))
    assert values(materialized_df) == [0, 1]
    assert (
        shared_folder(spark).qualified().removeprefix("file:")
        in materialized_df.inputFiles()[0]
    )


def _make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(
        sparkContext=context,
        conf=SimpleNamespace(get=lambda name, default: checkpoint_dir),
    )


def test_cluster_uses_configured_checkpoint_dir():
    assert output_folder(_make_stub_session("yarn", "hdfs:///shared")).path.startswith(
        "hdfs:///shared/"
    )


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        output_folder(_make_stub_session("yarn", None))


def test_local_mode_falls_back_to_temp_folder():
    assert Path(shared_folder(_make_stub_session("local[2]", None)).path).is_dir()
