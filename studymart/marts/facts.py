"""Incremental mart maintenance, with a cost that scales with the amount of new data."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studymart.functions.dates import stamp_literal
from studymart.marts.star import RUN_DAY_COLUMN, get_latest_rows, newest_first
from studymart.model.tables import LOAD_TIMESTAMP
from studymart.operators.incremental import high_water_mark, is_after, upsert
from studymart.operators.rows import first_per_key
from studymart.sources.batches import BATCH, Batch, BatchFolder, read_batches
from studymart.sources.folders import Folder, unique_suffix

MAX_DELTAS = 32
_ROWS = "rows"
_DELTA = "delta"


@dataclass(frozen=True)
class PendingDelta:
    """A delta written ahead of its run and not yet visible to readers."""

    folder: Folder
    schema: StructType
    measures: dict


class UpsertedTable:
    """A merge-on-read table with one row per ``key``, stored as a base version plus subsequent deltas.

    An upsert writes only its delta. Once the deltas have more rows than the base, or there are more than
    ``MAX_DELTAS`` of them, the table is compacted into a new base version.
    """

    def __init__(self, root: Folder, key: str):
        self.key = key
        self.waiting: dict[date, PendingDelta] = {}
        self._batches = BatchFolder(root)

    def exists(self) -> bool:
        return self._batches.newest() is not None

    def notes(self) -> dict:
        """Return the metadata of the last write, both internal and caller-supplied."""
        return self._in_use()[-1].notes

    def newest_stamp(self) -> datetime | None:
        """Return the high-water mark. The base is scanned only if no delta's commit marker records a timestamp."""
        base, *deltas = self._in_use()
        timestamps = [ts for delta in deltas if (ts := delta.notes["newest"])] or [
            _get_batch_stats(base)["newest"]
        ]
        return max(map(datetime.fromisoformat, filter(None, timestamps)), default=None)

    def latest(self, staged: DataFrame) -> DataFrame:
        """Return the latest staging row per key, or per run and key if ``RUN_DAY_COLUMN`` is present."""
        if RUN_DAY_COLUMN in staged.columns:
            # Putting the run day first yields the sort order that the partitioned write needs.
            return first_per_key(
                staged, [RUN_DAY_COLUMN, self.key], newest_first(staged)
            ).drop(BATCH)
        return get_latest_rows(staged, self.key)

    def read(self) -> DataFrame:
        base, *deltas = self._in_use()
        if not deltas:
            return base.read(_ROWS)
        changes = read_batches(_ROWS, deltas)
        latest = (
            get_latest_rows(changes, self.key)
            if len(deltas) > 1
            else changes.drop(BATCH)
        )
        return upsert(base.read(_ROWS), latest, self.key, _row_count(deltas))

    def replace(self, rows: DataFrame, **notes: str) -> None:
        with self._batches.new_batch() as batch:
            batch.write(_ROWS, rows)
            batch.notes = notes

    def upsert(self, delta: DataFrame, **notes: str) -> None:
        """Upsert rows, which must have unique keys and load timestamps later than all stored rows.

        If ``RUN_DAY_COLUMN`` is present, keys must be unique per run. A single job then writes one pending delta for
        each run that has rows, tracked in ``waiting``.
        """
        if RUN_DAY_COLUMN in delta.columns:
            self.waiting = _write_pending_deltas(self._batches.root, delta)
        else:
            with self._new_delta(notes) as batch:
                batch.write(_ROWS, delta)

    def publish(self, run_day: date, **notes: str) -> None:
        """Commit the pending delta for this run. Runs must be published in chronological order."""
        pending = self.waiting.pop(run_day)
        with self._new_delta(notes) as batch:
            pending.folder.rename(batch.folder(_ROWS))
            batch.schemas[_ROWS] = pending.schema
            batch.notes = pending.measures

    def unused_folders(self) -> list[str]:
        return self._batches.unused_folders(self._in_use() if self.exists() else [])

    @contextmanager
    def _new_delta(self, notes: dict[str, str]) -> Iterator[Batch]:
        """Yield a batch to write a delta to, then publish it and compact the table if needed."""
        base, *deltas = self._in_use()
        base_row_count = (
            self.notes().get("whole_rows") or _get_batch_stats(base)["rows"]
        )
        with self._batches.new_batch([_DELTA]) as batch:
            yield batch
            batch.notes = {
                **notes,
                **_get_batch_stats(batch),
                "whole_rows": base_row_count,
            }
        if len(deltas) >= MAX_DELTAS or _row_count([*deltas, batch]) > base_row_count:
            self.replace(self.read(), **notes)

    def _in_use(self) -> list[Batch]:
        batches = self._batches.published()
        if not batches:
            raise FileNotFoundError(
                f"No table has been written to {self._batches.root.path}"
            )
        return batches[
            max(
                index
                for index, batch in enumerate(batches)
                if _DELTA not in batch.labels
            ) :
        ]


def _get_batch_stats(batch: Batch) -> dict:
    """Return the batch's metadata, computing its row count (``rows``) and max timestamp (``newest``) on first use."""
    if "rows" not in batch.notes:
        # An Observation would avoid this scan, but in Spark 4.1 it breaks serialization of the session's ML models.
        ((count, max_timestamp),) = (
            batch.read(_ROWS).selectExpr("count(*)", f"max({LOAD_TIMESTAMP})").collect()
        )
        batch.notes |= {
            "rows": count,
            "newest": max_timestamp and max_timestamp.isoformat(),
        }
    return batch.notes


def _write_pending_deltas(root: Folder, deltas: DataFrame) -> dict[date, PendingDelta]:
    """Write the deltas of several runs and collect their statistics.

    The batch has no commit marker, so an interrupted job leaves it unused.
    """
    pending_batch = Batch(root, f"ahead-{unique_suffix()}", labels=[])
    pending_batch.write(_ROWS, deltas, partition_by=[RUN_DAY_COLUMN])
    run_stats = (
        pending_batch.read(_ROWS)
        .groupBy(RUN_DAY_COLUMN)
        .agg(F.count("*"), F.max(LOAD_TIMESTAMP))
        .collect()
    )
    schema = deltas.drop(RUN_DAY_COLUMN).schema
    return {
        day: PendingDelta(
            pending_batch.folder(_ROWS) / f"{RUN_DAY_COLUMN}={day}",
            schema,
            {"rows": count, "newest": max_timestamp.isoformat()},
        )
        for day, count, max_timestamp in run_stats
    }


def _row_count(deltas: list[Batch]) -> int:
    return sum(delta.notes["rows"] for delta in deltas)


def refresh_fact(fact: UpsertedTable, staged: DataFrame) -> DataFrame:
    """Upsert the staging rows newer than the fact's high-water mark, and return the fact.

    A missing or empty fact gets a full load. Links are never deleted. Late-arriving rows at or before the
    high-water mark are skipped, so load timestamps must be increasing.
    """
    if not fact.exists():
        fact.replace(get_latest_rows(staged, fact.key))
        return fact.read()
    delta = staged.filter(is_after(LOAD_TIMESTAMP, fact.newest_stamp()))
    if (
        RUN_DAY_COLUMN in delta.columns
        or not delta.isEmpty()
        or not set(delta.columns) <= {*fact.read().columns, BATCH}
    ):
        fact.upsert(fact.latest(delta))
    return fact.read()


def preview_refresh(
    fact_keys: DataFrame, high_water: datetime | None, staged: DataFrame, key: str
) -> DataFrame:
    """Return a one-row dry-run summary of :func:`refresh_fact` for a fact with these keys and high-water mark."""
    in_delta = is_after(LOAD_TIMESTAMP, high_water)
    counts_per_key = (
        staged.select(key, in_delta.alias("in_delta"))
        .unionByName(
            fact_keys.select(key, F.lit(True).alias("in_fact")),
            allowMissingColumns=True,
        )
        .groupBy(key)
        .agg(
            F.count_if("in_delta").alias("taken"),
            F.count_if(~F.col("in_delta")).alias("skipped"),
            F.count("in_fact").alias("stored"),
        )
    )
    totals = counts_per_key.selectExpr(
        "coalesce(sum(taken), 0) AS delta_rows",
        "coalesce(sum(skipped), 0) AS skipped_rows",
        "count_if(taken > 0 AND stored = 0) AS keys_inserted",
        "count_if(taken > 0 AND stored > 0) AS keys_replaced",
        "count_if(taken = 0 AND stored > 0) AS keys_untouched",
    )
    return totals.select(stamp_literal(high_water).alias("high_water"), "*")
