from datetime import date, datetime
from pathlib import Path

import pytest

from studymart.functions.dates import start_of_day
from studymart.marts import facts as facts_module
from studymart.marts import store as store_module
from studymart.marts.calendar import build_date_dimension
from studymart.marts.facts import UpsertedTable, refresh_fact
from studymart.marts.measures import ComplexityWeights, compute_complexity
from studymart.marts.snapshots import SnapshotTable, take_snapshot
from studymart.marts.star import StagingAsOf, get_latest_rows, build_mart_rows
from studymart.marts.store import SNAPSHOT_SOURCES, MartStore, RefreshMode
from studymart.model.tables import (
    LINKS,
    SITES,
    LOAD_TIMESTAMP,
    STUDIES,
    STUDY_INTERVENTIONS,
    STUDY_SITES,
    STUDY_SPONSORS,
)
from studymart.sources.inputs import DataFolder, staged_name
from tests.support import (
    AUGUST,
    JULY,
    JUNE,
    StubStaging,
    to_multiset,
    capture_spark_events,
    with_executor_failure,
    create_df,
    links,
    get_physical_plan,
    count_queries_scanning_table,
    staged,
    values,
)


def make_study_row(status, loaded_at, key="study"):
    return {
        "study_key": key,
        "nct_id": key,
        "overall_status": status,
        LOAD_TIMESTAMP: loaded_at,
    }


class TestFacts:
    @pytest.fixture
    def fact(self, folder):
        return UpsertedTable(folder, STUDY_SITES.key)

    @pytest.fixture
    def refresh(self, spark, folder):
        return lambda *rows: refresh_fact(
            UpsertedTable(folder, STUDY_SITES.key), staged(spark, STUDY_SITES, *rows)
        )

    def test_small_delta_does_not_rewrite_or_shuffle_existing_rows(
        self, spark, refresh, configure
    ):
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        base_files = set(
            refresh(*((key, "s", "old", JUNE) for key in "abc")).inputFiles()
        )
        fact_df = refresh(("b", "s", "new", JULY)).select(STUDY_SITES.key, "site_key")
        assert values(fact_df) == [("a", "old"), ("b", "new"), ("c", "old")]
        assert spark.read.parquet(*set(fact_df.inputFiles()) - base_files).count() == 1
        assert "hashpartitioning" not in get_physical_plan(fact_df)

    def test_upsert_after_first_delta_uses_markers_to_skip_base_scan(self, refresh):
        base_files = refresh(*((key, "s", "old", JUNE) for key in "abc")).inputFiles()
        refresh(("b", "s", "new", JULY))
        contents = {
            path: path.read_bytes()
            for path in (Path(uri.removeprefix("file://")) for uri in base_files)
        }
        for path in contents:
            path.write_bytes(b"unreadable")  # Corrupt the file so that any scan fails
        fact_df = refresh(("a", "s", "late", JUNE), ("c", "s", "newer", AUGUST))
        for path, content in contents.items():
            path.write_bytes(content)
        assert len({Path(uri).parent for uri in fact_df.inputFiles()}) == 3
        assert values(refresh(), STUDY_SITES.key, "site_key") == [
            ("a", "old"),
            ("b", "new"),
            ("c", "newer"),
        ]

    def test_compacts_deltas_over_count_or_size_threshold(
        self, fact, refresh, monkeypatch
    ):
        monkeypatch.setattr(facts_module, "MAX_DELTAS", 2)
        batches = ["abcd", "a", "ae", "e", "uvwxyz"]
        folder_counts = []
        for day, keys in enumerate(batches, start=1):
            fact_df = refresh(
                *((key, "s", str(day), datetime(2025, 1, day)) for key in keys)
            )
            folder_counts.append(
                len({Path(uri).parent for uri in fact_df.inputFiles()})
            )
            latest = {
                key: str(batch_no)
                for batch_no, batch in enumerate(batches[:day], start=1)
                for key in batch
            }
            assert values(fact_df, STUDY_SITES.key, "site_key") == sorted(
                latest.items()
            )
        assert folder_counts == [1, 2, 3, 1, 1]
        assert len(fact.unused_folders()) == 6

    def test_loads_only_rows_after_watermark(self, refresh):
        refresh(("kept", "s", "a", JUNE), ("replaced", "s", "b", JULY))
        fact_df = refresh(
            ("late", "s", "c", JUNE),
            ("tied", "s", "d", JULY),
            ("replaced", "s", "e", AUGUST),
        )
        assert values(fact_df, STUDY_SITES.key, "site_key") == [
            ("kept", "a"),
            ("replaced", "e"),
        ]

    def test_empty_fact_table_gets_full_load(self, refresh):
        assert refresh().isEmpty()
        assert values(
            refresh(("link", "s", "a", JUNE), ("link", "s", "b", JULY)), "site_key"
        ) == ["b"]

    def test_refresh_without_new_rows_does_not_rewrite_files(self, refresh):
        row = ("link", "s", "a", JUNE)
        assert sorted(refresh(row).inputFiles()) == sorted(refresh(row).inputFiles())

    def test_failed_refresh_leaves_fact_table_readable(self, spark, fact, refresh):
        refresh(("link", "s", "a", JUNE))
        updates_df = staged(spark, STUDY_SITES, ("link", "s", "b", JULY))
        with pytest.raises(Exception, match="made-up failure"):
            refresh_fact(fact, updates_df.union(with_executor_failure(updates_df)))
        assert values(fact.read(), "site_key") == ["a"]

    def test_schema_evolution_appends_new_columns_and_keeps_missing_ones(
        self, spark, folder
    ):
        fact = UpsertedTable(folder, "key")
        initial_df = create_df(
            spark,
            [("a", 1, JUNE), ("b", 2, JUNE)],
            f"key string, lost int, {LOAD_TIMESTAMP} timestamp_ntz",
        )
        updates_df = create_df(
            spark,
            [("b", 3, JULY)],
            f"key string, new int, {LOAD_TIMESTAMP} timestamp_ntz",
        )
        refresh_fact(fact, initial_df)
        assert "new" in refresh_fact(fact, updates_df.limit(0)).columns
        merged_df = refresh_fact(fact, updates_df)
        assert merged_df.columns == ["key", "lost", LOAD_TIMESTAMP, "new"]
        assert values(merged_df) == [("a", 1, JUNE, None), ("b", None, JULY, 3)]


class TestSnapshots:
    @pytest.fixture
    def staging(self, spark):
        study_rows = [
            make_study_row("RECRUITING", JUNE),
            make_study_row("SUSPENDED", JULY),
            make_study_row("COMPLETED", AUGUST),
        ]
        studies_df = staged(spark, STUDIES, *study_rows)
        study_sites_df = staged(
            spark,
            STUDY_SITES,
            ("first", "study", "a", JUNE),
            ("second", "study", "b", JULY),
        )
        return StubStaging(spark, {STUDIES: studies_df, STUDY_SITES: study_sites_df})

    def test_append_skips_dates_on_or_before_latest_snapshot(self, spark, folder):
        table = SnapshotTable(folder)
        facts = {link: staged(spark, link) for link in LINKS}
        for day, status in ((2, "first"), (2, "rerun"), (3, "next"), (1, "earlier")):
            run_time = datetime(2025, 10, day, 1)
            table.append(
                take_snapshot(
                    staged(spark, STUDIES, make_study_row(status, JUNE)),
                    facts,
                    run_time,
                ),
                [run_time.date()],
            )
        assert values(table.read(), "snapshot_date_key", "overall_status") == [
            (20251002, "first"),
            (20251003, "next"),
        ]
        assert values(table.newest(), "created_at") == [datetime(2025, 10, 3, 1)]

    def test_interrupted_replay_resumes_from_first_missing_date(
        self, spark, folder, staging
    ):
        run_dates = [JUNE.date(), JULY.date()]
        MartStore(folder).replay(staging, run_dates[:1])
        failing_staging = StubStaging(
            spark,
            {**staging.tables, STUDIES: with_executor_failure(staging.staged(STUDIES))},
        )
        with pytest.raises(Exception, match="made-up failure"):
            MartStore(folder).replay(failing_staging, run_dates)
        assert MartStore(folder).snapshots.dates() == run_dates[:1]

        MartStore(folder).replay(staging, run_dates)
        history = values(
            MartStore(folder).snapshots.read(),
            "snapshot_date_key",
            "overall_status",
            "num_sites",
        )
        assert history == [(20250630, "RECRUITING", 1), (20250701, "SUSPENDED", 2)]

    def test_replay_shares_one_staging_scan_after_first_run(
        self, spark, folder, data_folders, tmp_path
    ):
        staging = DataFolder(spark, data_folders["hostile"])
        run_dates = [JUNE.date(), JULY.date(), AUGUST.date()]
        events = capture_spark_events(
            spark, tmp_path, lambda: MartStore(folder).replay(staging, run_dates)
        )
        assert [
            count_queries_scanning_table(events, staged_name(table))
            for table in SNAPSHOT_SOURCES
        ] == [2] * 5

    def test_interrupted_replay_does_not_expose_deltas_of_later_runs(
        self, folder, staging, monkeypatch
    ):
        marts = MartStore(folder)
        run_dates = [JUNE.date(), JULY.date(), AUGUST.date()]

        def fail_july_snapshot(studies_df, facts, run_time):
            return take_snapshot(
                with_executor_failure(studies_df) if run_time == JULY else studies_df,
                facts,
                run_time,
            )

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up failure"
        ):
            patch.setattr(store_module, "take_snapshot", fail_july_snapshot)
            marts.replay(staging, run_dates)
        assert values(
            MartStore(folder).read(STUDIES.mart), "overall_status", "dbt_updated_at"
        ) == [("SUSPENDED", JULY)]
        marts.replay(staging, run_dates)
        history = values(
            marts.snapshots.read(), "snapshot_date_key", "overall_status", "num_sites"
        )
        assert history == [
            (20250630, "RECRUITING", 1),
            (20250701, "SUSPENDED", 2),
            (20250818, "COMPLETED", 2),
        ]

    def test_replay_matches_incremental_runs_on_edge_cases(
        self, spark, folder, monkeypatch
    ):
        monkeypatch.setattr(store_module, "RUNS_PER_SCAN", 2)
        between_runs = datetime(2025, 7, 15)
        after_last_run = datetime(2026, 1, 1)
        study_rows = [make_study_row("RECRUITING", JUNE)] * 2 + [
            make_study_row(None, AUGUST),
            make_study_row("A", JULY, None),
            make_study_row("B", None),
        ]
        study_site_rows = [
            ("early", "study", "a", datetime(2020, 1, 1)),
            ("moved", "study", "a", JULY),
            ("moved", "other", "a", AUGUST),
            *[("twice", "study", None, between_runs)] * 2,
            (None, "study", "a", JULY),
            (None, "study", "b", AUGUST),
            ("unstamped", "study", "a", None),
            ("future", "study", "a", after_last_run),
        ]
        tables = {
            STUDIES: staged(spark, STUDIES, *study_rows),
            STUDY_SITES: staged(spark, STUDY_SITES, *study_site_rows),
        }
        staging = StubStaging(spark, tables)
        run_dates = [JUNE.date(), JULY.date(), AUGUST.date(), date(2025, 9, 1)]
        replayed = MartStore(folder / "replayed")
        incremental = MartStore(folder / "single")
        replayed.replay(staging, run_dates + run_dates)
        for run_date in run_dates:
            incremental.refresh(
                StagingAsOf(staging, run_date),
                start_of_day(run_date),
                SNAPSHOT_SOURCES,
                RefreshMode.INCREMENTAL,
            )
        assert to_multiset(replayed.snapshots.read().collect()) == to_multiset(
            incremental.snapshots.read().collect()
        )
        for table in SNAPSHOT_SOURCES:
            actual = replayed.keyed[table.mart]
            expected = incremental.keyed[table.mart]
            assert (actual.read().schema, actual.notes()) == (
                expected.read().schema,
                expected.notes(),
            )
            assert to_multiset(actual.read().collect()) == to_multiset(
                expected.read().collect()
            )

    def test_monthly_snapshot_keeps_first_run_of_month(self, folder, staging):
        table = SnapshotTable(folder)
        table.append_months(
            staging, [date(2025, 6, 30), date(2025, 8, 18), date(2025, 8, 17)]
        )
        table.append_months(staging, [date(2025, 8, 31), date(2025, 10, 5)])
        history = values(table.read(), "snapshot_date_key", "overall_status")
        assert history == [
            (20250601, "RECRUITING"),
            (20250801, "SUSPENDED"),
            (20251001, "COMPLETED"),
        ]

    def test_full_refresh_loads_late_arriving_links(self, spark, folder, staging):
        marts = MartStore(folder)
        staging_without_june = StubStaging(
            spark, {STUDY_SITES: staging.staged(STUDY_SITES).filter("site_key = 'b'")}
        )
        marts.refresh_one(staging_without_june, STUDY_SITES, AUGUST)
        assert marts.refresh_one(staging, STUDY_SITES, AUGUST).count() == 1
        assert (
            marts.refresh_one(staging, STUDY_SITES, AUGUST, RefreshMode.FULL).count()
            == 2
        )

    def test_as_of_date_includes_last_microsecond_of_day(self, staging):
        assert StagingAsOf(staging, AUGUST.date()).staged(STUDIES).count() == 3


@pytest.mark.parametrize("table", [STUDIES, SITES], ids=lambda table: table.mart)
def test_upserted_dimension_matches_full_rebuild(spark, folder, data_folders, table):
    staging = DataFolder(spark, data_folders["hostile"])
    MartStore(folder).refresh_one(StagingAsOf(staging, AUGUST.date()), table, JUNE)
    upserted_df = MartStore(folder).refresh_one(
        staging, table, JULY, RefreshMode.INCREMENTAL
    )
    assert to_multiset(upserted_df.collect()) == to_multiset(
        build_mart_rows(staging, table, JULY).collect()
    )


def test_get_latest_rows_deduplicates_before_shuffle(spark):
    latest_df = get_latest_rows(
        staged(spark, STUDIES, make_study_row("A", JUNE), make_study_row(None, JULY)),
        "study_key",
    )
    assert "row_number(), 1, Partial" in get_physical_plan(latest_df)
    assert values(latest_df, "overall_status") == [None]


def test_date_dimension_is_independent_of_session_time_zone(spark, configure):
    # Samoa had no 30 December 2011.
    configure({"spark.sql.session.timeZone": "Pacific/Apia"})
    holidays_df = create_df(spark, [(date(2012, 1, 1),)] * 2, "holiday_date date")
    dates_df = build_date_dimension(holidays_df, date(2011, 12, 30), date(2012, 1, 2))
    assert values(
        dates_df, "date_key", "day_name", "week", "is_weekend", "is_holiday"
    ) == [
        (20111230, "Friday", 52, False, False),
        (20111231, "Saturday", 52, True, False),
        (20120101, "Sunday", 52, True, True),
        (20120102, "Monday", 1, False, False),
    ]


def test_complexity_is_weighted_mean(spark):
    scores_df = compute_complexity(
        staged(spark, STUDIES, ("study",)),
        staged(spark, SITES),
        links(spark, STUDY_SITES, [("study", "a"), ("study", "b")]),
        staged(spark, STUDY_INTERVENTIONS),
        links(
            spark,
            STUDY_SPONSORS,
            [("study", "lead", True, False), ("study", "partner", False, True)],
        ),
        ComplexityWeights(sites=2, interventions=1, collaborators=1),
    )
    assert values(scores_df, "complexity_score") == [(2 * 2 + 1) / 4]
    with pytest.raises(ValueError):
        ComplexityWeights(0, 0, 0)
