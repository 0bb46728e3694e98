"""Nightly pipeline: land and compact fetched pages, load them into staging, and refresh the marts."""

import logging
from collections.abc import Collection
from datetime import date, datetime
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studymart.concurrency import map_concurrently
from studymart.functions.dates import start_of_day
from studymart.ingest.compaction import CompactedDocumentStore
from studymart.ingest.landing import LandingZone
from studymart.ingest.status import RunLog
from studymart.marts.calendar import build_date_dimension
from studymart.marts.store import DATE_MART, MartStore, RefreshMode
from studymart.model.tables import STAGING_TABLES, LOAD_TIMESTAMP, STUDIES
from studymart.operators.incremental import high_water_mark
from studymart.operators.rows import distinct_days
from studymart.quality.checks import build_check_report
from studymart.quality.declared import MART_CHECKS
from studymart.sources.batches import OverwriteTable
from studymart.sources.folders import Folder, output_folder
from studymart.sources.inputs import DataFolder
from studymart.staging.area import StagingArea
from studymart.streaming.extraction import ResumableExtraction

log = logging.getLogger(__name__)


class Stage(Enum):
    EXTRACT = "extract"
    LOAD = "load"
    MARTS = "marts"


class Warehouse:
    """All warehouse layers under one root folder.

    Each stage derives its pending work from persisted state, so stages can run together or in separate processes,
    and retrying a failed call resumes where it stopped. A day is complete once it is loaded: late-arriving
    responses are landed and trigger a warning, but are only loaded on request.
    """

    def __init__(self, root: Folder):
        self._spark = root.spark
        self._rebuilds = root / "rebuilds"
        self.extraction_log = RunLog(root / "extraction_log")
        self.landing = LandingZone(root / "landing")
        self.arrivals = ResumableExtraction(self.landing, root / "arrivals")
        self.compacted = CompactedDocumentStore(root / "compacted")
        self.staging = StagingArea(root / "staging")
        self.marts = MartStore(root / "marts")
        self.quality_report = OverwriteTable(root / "quality_report")

    def run(
        self,
        stages: Collection[Stage | str],
        replies: DataFrame | None = None,
        run_time: datetime | None = None,
        refresh: RefreshMode = RefreshMode.STANDARD,
        load_late_pages: bool = False,
        holidays: DataFrame | None = None,
    ) -> None:
        """Run the selected stages in pipeline order."""
        selected_stages = set(map(Stage, stages))
        if not selected_stages:
            raise ValueError(
                "Choose at least one of the stages extract, load and marts"
            )
        if Stage.EXTRACT in selected_stages:
            self.extract(replies)
        if Stage.LOAD in selected_stages:
            self.load(load_late_pages)
        if Stage.MARTS in selected_stages:
            self.refresh_marts(run_time, refresh, holidays)

    def extract(self, replies: DataFrame | None = None) -> None:
        """Land new responses and compact the days not yet loaded. Omit ``replies`` if :attr:`arrivals` lands them."""
        if replies is None and self.landing.is_empty():
            raise ValueError("The extract stage needs replies to land")
        with self.extraction_log.run():
            if replies is not None:
                self.landing.land(replies)
            if days := self._unfinished(self.landing.days()):
                self._compact(days)

    def load(self, load_late_pages: bool = False) -> None:
        """Load pending compacted days into staging, and warn about any skipped data.

        With ``load_late_pages``, every day that has :meth:`late_pages` is recompacted and reloaded with its original
        load timestamp.
        """
        if days := self._unfinished(self.compacted.days()):
            self._load(days)
        if not self.landing.days_changed_since(self.staging.origins()):
            return
        late_pages = self.late_pages()
        if not load_late_pages and (count := late_pages.count()):
            log.warning(
                "%d pages came after their day was loaded and are not in staging; see --load-late-pages",
                count,
            )
        if load_late_pages and (days := distinct_days(late_pages, "ingest_date")):
            self._compact(days)
            self._load(days)

    def late_pages(self) -> DataFrame:
        """Return successful responses that landed too late for their day's load. Imported days are excluded."""
        return self.landing.pages_since(self.staging.origins())

    def refresh_marts(
        self,
        run_time: datetime | None = None,
        mode: RefreshMode = RefreshMode.STANDARD,
        holidays: DataFrame | None = None,
    ) -> None:
        """Refresh all marts (as of the latest load by default), take any snapshots due, and recreate the views.

        Loading late pages forces a full refresh on the next run, because they reuse an existing load timestamp. The
        date dimension is built on the first run and rebuilt whenever ``holidays`` is provided.
        """
        run_time = run_time or max(self.staging.loads(), default=None)
        run_time = run_time or high_water_mark(
            self.staging.staged(STUDIES), LOAD_TIMESTAMP
        )
        if run_time is None:
            log.warning("Staging is empty, so there are no marts to build")
            return
        reload_count = self.staging.reload_count()
        needs_full_refresh = (
            reload_count > 0 and not (self._rebuilds / str(reload_count)).exists()
        )
        steps = [
            lambda: self.marts.refresh(
                self.staging,
                run_time,
                mode=RefreshMode.FULL if needs_full_refresh else mode,
            ),
            lambda: self._keep_calendar(holidays),
        ]
        map_concurrently(self._spark, steps, lambda step: step())
        if needs_full_refresh:
            self._rebuilds.create_text(str(reload_count), run_time.isoformat())
        self.marts.keep_monthly_snapshot()
        self.marts.create_views()

    def check(self) -> DataFrame:
        """Run the data quality checks on the stored marts, then persist and return the report."""
        marts = {table.mart: self.marts.read(table.mart) for table in STAGING_TABLES}
        return self.quality_report.replace(build_check_report(marts, MART_CHECKS))

    def unused_folders(self) -> list[str]:
        """List folders orphaned by failed runs and superseded versions. The warehouse never deletes anything itself."""
        layers = (
            self.landing,
            self.compacted,
            self.staging,
            self.marts,
            self.quality_report,
        )
        return [folder for layer in layers for folder in layer.unused_folders()]

    def _compact(self, days: list[date]) -> None:
        # Capture the state first, so a page that lands during compaction is at worst reported as late, never missed.
        landing_state = self.landing.state()
        self.compacted.replace(self.landing.shards(days), days, origin=landing_state)
        log.info("Compacted %s", ", ".join(map(str, days)))

    def _load(self, days: list[date]) -> None:
        self.staging.load_documents(
            self.compacted.read(days),
            days,
            origins=self.compacted.origins(),
            reload=True,
        )
        if (
            count := self.staging.skipped_documents()
            .filter(F.col("ingest_date").isin(days))
            .count()
        ):
            log.warning(
                "%d documents were rejected as unreadable or without an id; see the command problems",
                count,
            )

    def _keep_calendar(self, holidays: DataFrame | None) -> None:
        date_dimension = self.marts.rebuilt[DATE_MART]
        if holidays is not None:
            date_dimension.replace(build_date_dimension(holidays))
        elif not date_dimension.exists():
            date_dimension.replace(
                build_date_dimension(
                    self._spark.sql("SELECT date(NULL) AS holiday_date LIMIT 0")
                )
            )

    def _unfinished(self, days: list[date]) -> list[date]:
        load_timestamps = self.staging.loads()
        return [day for day in days if start_of_day(day) not in load_timestamps]


def daily_run(
    spark: SparkSession,
    data_dir: str,
    stages: Collection[Stage | str] = tuple(Stage),
    output: str | None = None,
) -> DataFrame:
    """Import the staging history, run the pipeline on the fetched pages, and return the latest snapshot."""
    warehouse = Warehouse(output_folder(spark, output))
    warehouse.staging.adopt_history(data_dir)
    warehouse.run(stages, DataFolder(spark, data_dir).replies())
    return warehouse.marts.snapshots.newest().drop("created_at")
