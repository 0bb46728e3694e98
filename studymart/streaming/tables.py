"""Individual tables maintained from a stream: link facts, study statuses and other running aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studymart.model.tables import LOAD_TIMESTAMP, Link
from studymart.sources.folders import Folder
from studymart.streaming.runner import run_stream
from studymart.streaming.sink import UpsertSink, make_keep_latest_merge

_ROWS = "rows"


class StreamingFactTable:
    """A link fact table that upserts staged links, including late-arriving ones.

    The batch refresh skips rows with a load timestamp before its cutoff. Here a late row can still insert a link or
    backdate its ``first_loaded_at``, but never overwrites a newer row. The stored fact table is the only state.
    """

    def __init__(self, root: Folder, link: Link):
        self._link = link
        self._checkpoint = root / "checkpoint"
        self._sink = UpsertSink(root / "table", {_ROWS: self._merge})

    def run(self, links: DataFrame, trigger_interval: str | None = None) -> None:
        run_stream(
            links.withColumn("first_loaded_at", F.col(LOAD_TIMESTAMP)),
            self._checkpoint,
            self._upsert,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        return self._sink.read(_ROWS)

    def _upsert(self, links: DataFrame) -> None:
        self._sink.upsert({_ROWS: self._merge(links)})

    def _merge(self, links: DataFrame) -> DataFrame:
        key, *value_columns, _ = self._link.columns
        merged = links.groupBy(key).agg(
            F.max_by(F.struct(*value_columns), LOAD_TIMESTAMP).alias("latest"),
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max(LOAD_TIMESTAMP).alias(LOAD_TIMESTAMP),
        )
        return merged.select(key, "latest.*", "first_loaded_at", LOAD_TIMESTAMP)


class StreamingAggregateTable:
    """Materializes a streaming aggregation grouped by ``key``. Each micro-batch writes only the updated rows."""

    def __init__(self, root: Folder, key: str):
        self._checkpoint = root / "checkpoint"
        self._sink = UpsertSink(root / "table", {_ROWS: make_keep_latest_merge(key)})

    def run(self, aggregate: DataFrame, trigger_interval: str | None = None) -> None:
        run_stream(aggregate, self._checkpoint, self._upsert, trigger_interval)

    def read(self) -> DataFrame:
        return self._sink.read(_ROWS)

    def _upsert(self, updates: DataFrame) -> None:
        self._sink.upsert({_ROWS: updates})


def track_status_changes(studies: DataFrame) -> DataFrame:
    """Return each study's current and previous status, its number of status changes, and when it last changed.

    A late row can fall between two existing rows and add or remove a change, so the state holds the full status
    history. That is one small entry per load and study; duplicates are removed before the shuffle.
    """
    status_history = F.sort_array(
        F.collect_set(F.struct(LOAD_TIMESTAMP, "overall_status"))
    )
    run_starts_expr = "filter(seen, (row, i) -> i = 0 OR NOT row.overall_status <=> get(seen, i - 1).overall_status)"
    return (
        studies.groupBy("study_key")
        .agg(status_history.alias("seen"))
        .withColumn("runs", F.expr(run_starts_expr))
        .selectExpr(
            "study_key",
            "bigint(size(seen)) AS loads_seen",
            "element_at(runs, -1).overall_status AS current_status",
            "try_element_at(runs, -2).overall_status AS previous_status",
            "bigint(size(runs) - 1) AS status_changes",
            f"element_at(runs, -1).{LOAD_TIMESTAMP} AS status_since",
        )
    )
