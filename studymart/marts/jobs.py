"""Mart jobs that read a data folder or staging area. Tables are written to ``output``, or to a new shared folder."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studymart.concurrency import map_concurrently
from studymart.marts import measures
from studymart.marts.calendar import FIRST_DAY, LAST_DAY, build_date_dimension
from studymart.marts.facts import preview_refresh, refresh_fact
from studymart.marts.snapshots import take_snapshot
from studymart.marts.star import (
    StagingAsOf,
    get_current_rows,
    read_current,
    build_site_dimension,
)
from studymart.marts.store import DATE_MART, GEO_MART, MartStore
from studymart.model import tables
from studymart.model.tables import LINKS, LOAD_TIMESTAMP, Entity, Link
from studymart.operators.incremental import high_water_mark
from studymart.operators.rows import distinct_days, union_all
from studymart.sources.folders import output_folder
from studymart.sources.inputs import HOLIDAYS, DataFolder
from studymart.staging.area import open_staging

# Fixed defaults for job parameters. Jobs never read the system clock, so runs are reproducible.
RUN_TIME = datetime(2025, 10, 8)
PREVIOUS_REFRESH = date(2025, 8, 31)


def build_marts(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    output: str | None = None,
) -> DataFrame:
    """Build all ten marts from staging, and return an overview of the stored tables."""
    marts = MartStore(output_folder(spark, output))
    marts.refresh(open_staging(spark, data_dir), run_time)
    return marts.overview()


def _refresh_dimension(
    spark: SparkSession,
    data_dir: str,
    entity: Entity,
    output: str | None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    return MartStore(output_folder(spark, output)).refresh_one(
        open_staging(spark, data_dir), entity, run_time
    )


def dim_studies(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the study dimension, with active flag, parsed dates, enrollment category and age group."""
    return _refresh_dimension(spark, data_dir, tables.STUDIES, output, run_time)


def dim_sponsors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the sponsor dimension from each sponsor's latest staging row."""
    return _refresh_dimension(spark, data_dir, tables.SPONSORS, output)


def dim_conditions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the condition dimension from each condition's latest staging row."""
    return _refresh_dimension(spark, data_dir, tables.CONDITIONS, output)


def dim_interventions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the intervention dimension from each intervention's latest staging row."""
    return _refresh_dimension(spark, data_dir, tables.INTERVENTIONS, output)


def dim_sites(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the site dimension, without coordinates, from each site's latest staging row."""
    return _refresh_dimension(spark, data_dir, tables.SITES, output)


def dim_sites_geo(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the variant of the site dimension that keeps latitude and longitude."""
    sites = build_site_dimension(
        *read_current(spark, data_dir, tables.SITES), coordinates=True
    )
    return MartStore(output_folder(spark, output)).rebuilt[GEO_MART].replace(sites)


def dim_date(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the date dimension, flagging the holidays listed in the data folder."""
    days = build_date_dimension(
        DataFolder(spark, data_dir).read(HOLIDAYS), first_day, last_day
    )
    return MartStore(output_folder(spark, output)).rebuilt[DATE_MART].replace(days)


def _refresh_link_fact(
    spark: SparkSession,
    data_dir: str,
    link: Link,
    previous_refresh: date,
    output: str | None,
) -> DataFrame:
    """Build the fact as of the previous refresh, then upsert the rows staged since."""
    staging = open_staging(spark, data_dir)
    fact = MartStore(output_folder(spark, output)).keyed[link.mart]
    refresh_fact(fact, StagingAsOf(staging, previous_refresh).staged(link))
    return refresh_fact(fact, staging.staged(link))


def fact_study_sponsor(
    spark: SparkSession,
    data_dir: str,
    previous_refresh: date = PREVIOUS_REFRESH,
    output: str | None = None,
) -> DataFrame:
    """Build the study-sponsor fact as of the previous refresh, then upsert the newer links."""
    return _refresh_link_fact(
        spark, data_dir, tables.STUDY_SPONSORS, previous_refresh, output
    )


def fact_study_condition(
    spark: SparkSession,
    data_dir: str,
    previous_refresh: date = PREVIOUS_REFRESH,
    output: str | None = None,
) -> DataFrame:
    """Build the study-condition fact as of the previous refresh, then upsert the newer links."""
    return _refresh_link_fact(
        spark, data_dir, tables.STUDY_CONDITIONS, previous_refresh, output
    )


def fact_study_intervention(
    spark: SparkSession,
    data_dir: str,
    previous_refresh: date = PREVIOUS_REFRESH,
    output: str | None = None,
) -> DataFrame:
    """Build the study-intervention fact as of the previous refresh, then upsert the newer links."""
    return _refresh_link_fact(
        spark, data_dir, tables.STUDY_INTERVENTIONS, previous_refresh, output
    )


def fact_study_site(
    spark: SparkSession,
    data_dir: str,
    previous_refresh: date = PREVIOUS_REFRESH,
    output: str | None = None,
) -> DataFrame:
    """Build the study-site fact as of the previous refresh, then upsert the newer links."""
    return _refresh_link_fact(
        spark, data_dir, tables.STUDY_SITES, previous_refresh, output
    )


def high_water_delta(
    spark: SparkSession, data_dir: str, previous_refresh: date = PREVIOUS_REFRESH
) -> DataFrame:
    """Count what a refresh would insert, replace and skip in each link fact last refreshed on ``previous_refresh``."""
    staging = open_staging(spark, data_dir)

    def preview_link(link: Link) -> DataFrame:
        loaded = StagingAsOf(staging, previous_refresh).staged(link)
        counts = preview_refresh(
            loaded,
            high_water_mark(loaded, LOAD_TIMESTAMP),
            staging.staged(link),
            link.key,
        )
        return counts.select(F.lit(link.mart).alias("model"), "*")

    return union_all(map_concurrently(spark, LINKS, preview_link))


def fact_study_snapshot(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    output: str | None = None,
) -> DataFrame:
    """Append the run date's snapshot of every study's status, enrollment and link counts, and return the history."""
    staging = open_staging(spark, data_dir)
    facts = {link: get_current_rows(staging, link) for link in LINKS}
    snapshots = MartStore(output_folder(spark, output)).snapshots
    snapshots.append(
        take_snapshot(get_current_rows(staging, tables.STUDIES), facts, run_time),
        [run_time.date()],
    )
    return snapshots.read()


def refresh_marts_daily(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the incremental refresh for each day on which studies were loaded, and return the snapshot history."""
    staging = open_staging(spark, data_dir)
    marts = MartStore(output_folder(spark, output))
    marts.replay(staging, distinct_days(staging.staged(tables.STUDIES), LOAD_TIMESTAMP))
    return marts.snapshots.read().drop("created_at")


def monthly_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store one snapshot for each month in which studies were loaded, as of its first load day."""
    staging = open_staging(spark, data_dir)
    snapshots = MartStore(output_folder(spark, output)).monthly_snapshots
    snapshots.append_months(
        staging, distinct_days(staging.staged(tables.STUDIES), LOAD_TIMESTAMP)
    )
    return snapshots.read().drop("created_at")


def planned_duration_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's planned duration in calendar months."""
    return measures.compute_planned_durations(
        *read_current(spark, data_dir, tables.STUDIES)
    )


def study_complexity(
    spark: SparkSession,
    data_dir: str,
    weights: measures.ComplexityWeights = measures.ComplexityWeights(),
) -> DataFrame:
    """Count each study's sites, interventions, collaborators and countries, and score its complexity."""
    sources = (
        tables.STUDIES,
        tables.SITES,
        tables.STUDY_SITES,
        tables.STUDY_INTERVENTIONS,
        tables.STUDY_SPONSORS,
    )
    return measures.compute_complexity(
        *read_current(spark, data_dir, *sources), weights
    )
