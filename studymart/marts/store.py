"""Storage and refresh orchestration for the marts."""

import logging
from collections.abc import Sequence
from datetime import date, datetime
from enum import Enum

from pyspark.sql import DataFrame

from studymart.concurrency import map_concurrently
from studymart.functions.dates import start_of_day
from studymart.marts.facts import UpsertedTable, refresh_fact
from studymart.marts.snapshots import SnapshotTable, with_snapshot_date, take_snapshot
from studymart.marts.star import (
    StagingAsOf,
    StagingByRun,
    SchemaOnlyStaging,
    conform_to_mart,
    build_mart_rows,
)
from studymart.model.tables import (
    LINKS,
    SNAPSHOT_MART,
    STAGING_TABLES,
    LOAD_TIMESTAMP,
    STUDIES,
    Link,
    Table,
)
from studymart.operators.incremental import is_after
from studymart.operators.rows import union_all
from studymart.sources.batches import OverwriteTable
from studymart.sources.folders import Folder
from studymart.sources.inputs import Staging

log = logging.getLogger(__name__)

SNAPSHOT_SOURCES = (STUDIES, *LINKS)
MONTHLY_SNAPSHOT_MART = f"{SNAPSHOT_MART}_monthly"
DATE_MART = "dim_date"
GEO_MART = "dim_sites_geo"

# Number of runs whose deltas a replay writes per batch. Bounds the shuffle size and the work lost on interruption.
RUNS_PER_SCAN = 10


class RefreshMode(Enum):
    """Controls which marts upsert only rows past their high-water mark. The others are rebuilt from all loads.

    A rebuild picks up late-arriving loads, but unlike an upsert, its cost grows with the history.
    """

    STANDARD = "standard"
    FULL = "full"
    INCREMENTAL = "incremental"

    def upserts(self, table: Table) -> bool:
        return self is RefreshMode.INCREMENTAL or (
            self is RefreshMode.STANDARD and isinstance(table, Link)
        )


class MartStore:
    """A folder with one subfolder per mart. Each mart is updated atomically, so an interrupted run can be retried."""

    def __init__(self, root: Folder):
        self._root = root
        self.keyed = {
            table.mart: UpsertedTable(root / table.mart, table.key)
            for table in STAGING_TABLES
        }
        self.rebuilt = {
            name: OverwriteTable(root / name) for name in (DATE_MART, GEO_MART)
        }
        self.snapshots = SnapshotTable(root / SNAPSHOT_MART)
        self.monthly_snapshots = SnapshotTable(root / MONTHLY_SNAPSHOT_MART)
        snapshot_tables = {
            SNAPSHOT_MART: self.snapshots,
            MONTHLY_SNAPSHOT_MART: self.monthly_snapshots,
        }
        self._by_name = {**self.keyed, **self.rebuilt, **snapshot_tables}

    def read(self, name: str) -> DataFrame:
        mart = self._by_name[name]
        # Every study reports the last refresh time. Apply it on read, since an upsert does not rewrite untouched rows.
        if name == STUDIES.mart and (run_time := mart.notes().get("run_time")):
            return conform_to_mart(
                mart.read(), STUDIES, datetime.fromisoformat(run_time)
            )
        return mart.read()

    def create_views(self) -> None:
        """Register the current state of each existing mart as a temp view with the same name."""
        existing_names = [name for name, mart in self._by_name.items() if mart.exists()]
        map_concurrently(
            self._root.spark,
            existing_names,
            lambda name: self.read(name).createOrReplaceTempView(name),
        )

    def refresh_one(
        self,
        staging: Staging,
        table: Table,
        run_time: datetime,
        mode: RefreshMode = RefreshMode.STANDARD,
    ) -> DataFrame:
        """Refresh one mart and return it. Standard mode rebuilds dimensions and upserts link facts."""
        target = self.keyed[table.mart]
        metadata = {} if isinstance(table, Link) else {"run_time": run_time.isoformat()}
        if not (mode.upserts(table) and target.exists()):
            target.replace(build_mart_rows(staging, table, run_time))
        elif run_time.date() in target.waiting:
            target.publish(run_time.date(), **metadata)
        elif isinstance(table, Link):
            return refresh_fact(target, staging.staged(table))
        else:
            changes = target.latest(
                staging.staged(table).filter(
                    is_after(LOAD_TIMESTAMP, target.newest_stamp())
                )
            )
            target.upsert(conform_to_mart(changes, table, run_time), **metadata)
        return self.read(table.mart)

    def refresh(
        self,
        staging: Staging,
        run_time: datetime,
        tables: Sequence[Table] = STAGING_TABLES,
        mode: RefreshMode = RefreshMode.STANDARD,
    ) -> None:
        """Refresh the marts for ``tables`` concurrently, then append the run date's snapshot if it is due."""
        results = map_concurrently(
            self._root.spark,
            tables,
            lambda table: self.refresh_one(staging, table, run_time, mode),
        )
        if self.snapshots.admits(run_time.date()):
            marts = {
                table: self.read(table.mart)
                for table in SNAPSHOT_SOURCES
                if table not in tables
            }
            marts.update(zip(tables, results))
            snapshot = take_snapshot(
                marts[STUDIES], {link: marts[link] for link in LINKS}, run_time
            )
            self.snapshots.append(snapshot, [run_time.date()])
        log.info("Refreshed %d marts as of %s", len(tables), run_time)

    def keep_monthly_snapshot(self) -> None:
        """Save the latest month's first daily snapshot as its monthly snapshot, dated the 1st, unless one exists."""
        snapshot_dates = self.snapshots.dates()
        if snapshot_dates and self.monthly_snapshots.admits(
            month_start := snapshot_dates[-1].replace(day=1)
        ):
            first_run_date = min(day for day in snapshot_dates if day >= month_start)
            self.monthly_snapshots.append(
                with_snapshot_date(self.snapshots.on([first_run_date]), month_start),
                [month_start],
            )

    def replay(
        self,
        staging: Staging,
        run_dates: Sequence[date],
        tables: Sequence[Table] = SNAPSHOT_SOURCES,
    ) -> None:
        """Backfill each run date that has no snapshot yet, oldest first, using staging data as of that date.

        After the first run builds any missing marts, one scan of a staging table yields the deltas for many runs.
        Each run publishes only its own delta, so the stored marts still advance one run date at a time.
        """
        pending_dates = sorted(filter(self.snapshots.admits, set(run_dates)))
        if pending_dates:
            self.refresh(
                StagingAsOf(staging, pending_dates[0]),
                start_of_day(pending_dates[0]),
                tables,
                RefreshMode.INCREMENTAL,
            )
        for start in range(1, len(pending_dates), RUNS_PER_SCAN):
            self._replay_from_one_scan(
                staging, pending_dates[start : start + RUNS_PER_SCAN], tables
            )

    def unused_folders(self) -> list[str]:
        return [
            folder
            for mart in self._by_name.values()
            for folder in mart.unused_folders()
        ]

    def overview(self) -> DataFrame:
        """Return one row per mart with its column and row counts, key range and latest timestamp."""
        mart_specs = [
            (table.mart, table.key, LOAD_TIMESTAMP) for table in STAGING_TABLES
        ]
        summaries = []
        for name, key, timestamp_col in [
            *mart_specs,
            (SNAPSHOT_MART, "snapshot_key", "created_at"),
        ]:
            df = self.read(name)
            summaries.append(
                df.selectExpr(
                    f"'{name}' AS model",
                    f"{len(df.columns)} AS column_count",
                    "count(*) AS row_count",
                    f"min({key}) AS min_key",
                    f"max({key}) AS max_key",
                    f"max({timestamp_col}) AS newest_stamp",
                )
            )
        return union_all(summaries)

    def _replay_from_one_scan(
        self, staging: Staging, run_dates: Sequence[date], tables: Sequence[Table]
    ) -> None:
        """Write the deltas for all runs up front, then publish each run's pending delta without rescanning staging."""
        staging_by_run = StagingByRun(staging, run_dates)
        mode = RefreshMode.INCREMENTAL
        try:
            map_concurrently(
                self._root.spark,
                tables,
                lambda table: self.refresh_one(
                    staging_by_run, table, start_of_day(run_dates[-1]), mode
                ),
            )
            for run_date in run_dates:
                self.refresh(
                    SchemaOnlyStaging(staging), start_of_day(run_date), tables, mode
                )
        finally:
            for table in tables:
                self.keyed[table.mart].waiting.clear()
