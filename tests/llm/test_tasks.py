import numpy as np

from studymart.llm import tasks


def test_tree_aggregation_sums_each_partition_once(spark, monkeypatch, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(tasks, "SUM_FAN_IN", 2)

    def count_ids(batches) -> np.ndarray:
        return sum(
            (np.bincount(batch["id"].to_numpy(), minlength=40) for batch in batches),
            np.zeros(40),
        )

    assert (
        tasks.sum_over_partitions(
            spark.range(40, numPartitions=11), count_ids, 40
        ).tolist()
        == [1] * 40
    )
