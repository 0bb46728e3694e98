"""The periodic snapshot fact: each study's status, enrollment and link counts as of a date."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studymart.functions.dates import date_key, stamp_literal
from studymart.functions.keys import snapshot_key
from studymart.functions.studies import is_active
from studymart.model.tables import LINKS, LOAD_TIMESTAMP, STUDIES, Link, Table
from studymart.model.types import BOOLEAN, INT, LONG, TEXT, TIMESTAMP, struct_type
from studymart.operators.history import get_states_as_of
from studymart.operators.rows import union_all
from studymart.sources.batches import BATCH, BatchFolder, read_batches
from studymart.sources.folders import Folder
from studymart.sources.inputs import Staging

SNAPSHOT_SCHEMA = struct_type(
    snapshot_key=TEXT,
    snapshot_date_key=INT,
    study_key=TEXT,
    overall_status=TEXT,
    enrollment_count=LONG,
    **{link.measure: LONG for link in LINKS},
    is_active=BOOLEAN,
    created_at=TIMESTAMP,
)


def count_links_per_study(
    facts: Mapping[Link, DataFrame], group_keys: Sequence[str] = (STUDIES.key,)
) -> DataFrame:
    """Count the rows in each fact per study. Studies without links are omitted.

    The facts are unioned and counted in one aggregation, which needs one shuffle and one join instead of the
    four of each needed to count them separately.
    """
    unioned = union_all(
        df.selectExpr(*group_keys, f"{index} AS fact")
        for index, df in enumerate(facts.values())
    )
    counts = (
        F.expr(f"count_if(fact = {index}) AS {link.measure}")
        for index, link in enumerate(facts)
    )
    return unioned.groupBy(*group_keys).agg(*counts)


def take_snapshot(
    studies: DataFrame, facts: Mapping[Link, DataFrame], run_time: datetime
) -> DataFrame:
    """Build one row per study, dated at ``run_time``. Links are counted even if their entity is unknown."""
    with_counts = studies.join(count_links_per_study(facts), STUDIES.key, "left")
    run_ts = stamp_literal(run_time)
    return _build_snapshot_rows(
        with_counts.withColumns(
            {"snapshot_date": run_ts.cast("date"), "created_at": run_ts}
        )
    )


def backfill_snapshots(
    staging: Staging, snapshot_dates: Mapping[date, date]
) -> DataFrame:
    """Reconstruct the snapshots for past run days in a single pass over staging.

    ``snapshot_dates`` maps each run day to the date its snapshot is stored under.
    """
    run_days = sorted(snapshot_dates)

    def get_run_states(table: Table, *value_columns: str) -> DataFrame:
        return get_states_as_of(
            staging.staged(table), table.key, LOAD_TIMESTAMP, value_columns, run_days
        )

    join_keys = [STUDIES.key, "day"]
    counts = count_links_per_study(
        {link: get_run_states(link, STUDIES.key) for link in LINKS}, join_keys
    )
    with_counts = get_run_states(STUDIES, "overall_status", "enrollment_count").join(
        counts, join_keys, "left"
    )
    date_lookup = F.map_from_arrays(
        F.lit(run_days), F.lit([snapshot_dates[day] for day in run_days])
    )
    day = F.col("day")
    return _build_snapshot_rows(
        with_counts.withColumns(
            {"snapshot_date": date_lookup[day], "created_at": day.cast(TIMESTAMP)}
        )
    )


def with_snapshot_date(snapshot: DataFrame, day: date) -> DataFrame:
    """Return the snapshot with its keys recomputed for another date."""
    return _build_snapshot_rows(snapshot.withColumn("snapshot_date", F.lit(day)))


def _build_snapshot_rows(with_counts: DataFrame) -> DataFrame:
    derived = {
        "snapshot_key": snapshot_key("snapshot_date", STUDIES.key),
        "snapshot_date_key": date_key("snapshot_date"),
        "is_active": is_active(),
    }
    return (
        with_counts.withColumns(derived)
        .select(SNAPSHOT_SCHEMA.names)
        .fillna(0, [link.measure for link in LINKS])
    )


class SnapshotTable:
    """Snapshot history, partitioned by date. Only later dates can be appended, and stored dates are immutable."""

    _ROWS = "rows"

    def __init__(self, root: Folder):
        self._batches = BatchFolder(root)

    def exists(self) -> bool:
        return self._batches.newest() is not None

    def dates(self) -> list[date]:
        return sorted(map(date.fromisoformat, self._batches.labels()))

    def admits(self, day: date) -> bool:
        """Return whether ``day`` is later than every stored date."""
        return all(day > stored for stored in self.dates())

    def append(self, snapshots: DataFrame, dates: Sequence[date]) -> None:
        """Append the snapshots for the ``dates`` after the last stored date. If there are none, nothing is computed."""
        new_dates = [day for day in dates if self.admits(day)]
        if not new_dates:
            return
        with self._batches.new_batch(day.isoformat() for day in new_dates) as batch:
            batch.write(
                self._ROWS,
                snapshots.filter(_snapshot_date_in(new_dates)),
                partition_by=["snapshot_date_key"],
            )

    def append_months(self, staging: Staging, run_days: Sequence[date]) -> None:
        """Append one snapshot per month, dated the first of the month, with data as of the month's first run."""
        first_runs = {day.replace(day=1): day for day in sorted(run_days, reverse=True)}
        pending = {
            day: month for month, day in first_runs.items() if self.admits(month)
        }
        if pending:
            self.append(backfill_snapshots(staging, pending), sorted(pending.values()))

    def read(self) -> DataFrame:
        batches = self._batches.published()
        if not batches:
            return self._batches.root.spark.createDataFrame([], SNAPSHOT_SCHEMA)
        return read_batches(self._ROWS, batches).drop(BATCH)

    def on(self, days: Sequence[date]) -> DataFrame:
        return self.read().filter(_snapshot_date_in(days))

    def newest(self) -> DataFrame:
        """Return the snapshot for the latest stored date."""
        return self.on(self.dates()[-1:])

    def unused_folders(self) -> list[str]:
        return self._batches.unused_folders()


def _snapshot_date_in(dates: Sequence[date]) -> Column:
    return F.col("snapshot_date_key").isin([int(f"{day:%Y%m%d}") for day in dates])
