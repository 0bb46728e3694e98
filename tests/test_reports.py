"""Compare the operational reports with manually computed results."""

from datetime import date, datetime

from studymart.analytics.changes import summarize_completion_changes
from studymart.analytics.timelines import find_overdue_studies
from studymart.ingest.audit import find_failed_pages
from studymart.model.tables import SPONSORS, LOAD_TIMESTAMP, STUDIES
from studymart.quality.completeness import compute_completeness
from studymart.sources.inputs import DataFolder
from studymart.staging.mentions import get_documents_with_id
from studymart.staging.normalize import count_candidate_rows
from tests.support import (
    AUGUST,
    JULY,
    JUNE,
    NEXT_DAY,
    StubStaging,
    make_page_body,
    get_physical_plan,
    replies,
    make_response,
    staged,
    values,
)


def test_lists_failed_and_missing_pages_with_retry_token(spark):
    responses_df = replies(
        spark,
        make_response(1, 1, make_page_body(token="old")),
        make_response(2, 1, make_page_body(token="to page 2")),
        make_response(3, 4, None, http_status=500, page_token="to page 4"),
        make_response(
            4, 4, "{cut", page_token="to page 4"
        ),  # Deliberately malformed JSON body
        make_response(5, 6, make_page_body()),
        make_response(6, 2, make_page_body(), NEXT_DAY),
    )
    assert values(
        find_failed_pages(responses_df),
        "day(ingest_date)",
        "page_no",
        "attempts",
        "page_token",
        "problem",
    ) == [
        (7, 2, 0, "to page 2", None),
        (7, 3, 0, None, None),
        (7, 4, 2, "to page 4", "bad_body"),
        (7, 5, 0, None, None),
        (8, 1, 0, None, None),
    ]


def test_duplicate_rows_do_not_affect_completeness(spark):
    rows = [
        (key, key, sponsor_class, loaded_at)
        for loaded_at in (JUNE, JULY)
        for key, sponsor_class in (("a", "NIH"), ("b", ""))
    ]
    staging = StubStaging(
        spark, {SPONSORS: staged(spark, SPONSORS, *rows, rows[-1], rows[-1])}
    )
    completeness_df = compute_completeness(staging).filter(
        "column_name = 'sponsor_class'"
    )
    fill_rates = values(
        completeness_df, LOAD_TIMESTAMP, "load_rows", "filled_share", "share_change"
    )
    assert fill_rates == [(JUNE, 2, 0.5, None), (JULY, 2, 0.5, 0)]


def test_active_studies_are_overdue_if_past_completion_or_not_recently_verified(spark):
    columns = ("study_key", "overall_status", "completion_date", "status_verified_date")
    rows = [
        ("current", "RECRUITING", "2025-10", "2023-10"),
        ("ended", "COMPLETED", "2020-01", None),
        ("junk date", "RECRUITING", None, "2025-13"),
        ("never verified", "RECRUITING", "2026-01", None),
        ("past its end", "RECRUITING", "2025-09-30", "2025-10"),
        ("stale", "RECRUITING", "2025-10", "2023-09"),
    ]
    overdue_df = find_overdue_studies(
        staged(spark, STUDIES, *(dict(zip(columns, row)) for row in rows)),
        date(2025, 10, 8),
    )
    assert values(
        overdue_df, "study_key", "months_past_completion", "months_unverified"
    ) == [
        ("junk date", None, None),
        ("never verified", -3, None),
        ("past its end", 1, 0),
        ("stale", 0, 25),
    ]


def test_completion_changes_count_delays_and_advances_and_skip_invalid_dates(spark):
    september = datetime(2025, 9, 1)
    dates_by_load = {
        JUNE: "2026-01",
        JULY: "2026-07-15",
        AUGUST: "2026-13",
        september: "2026-05",
    }
    rescheduled_rows = [
        {"study_key": "moving", "completion_date": raw_date, LOAD_TIMESTAMP: loaded_at}
        for loaded_at, raw_date in dates_by_load.items()
    ]
    same_month_rows = [
        {
            "study_key": "steady",
            "completion_date": f"2027-03-0{loaded_at.month}",
            LOAD_TIMESTAMP: loaded_at,
        }
        for loaded_at in dates_by_load
    ]
    assert values(
        summarize_completion_changes(
            staged(
                spark,
                STUDIES,
                *rescheduled_rows,
                rescheduled_rows[1],
                *same_month_rows,
                {"study_key": "undated"},
            )
        )
    ) == [
        ("moving", date(2026, 1, 1), date(2026, 5, 1), 4, 1, 1, september),
        ("steady", date(2027, 3, 1), date(2027, 3, 1), 0, 0, 0, None),
    ]


def test_counts_candidate_rows_for_all_tables_in_one_scan(spark, data_folders):
    plan = get_physical_plan(
        count_candidate_rows(
            get_documents_with_id(DataFolder(spark, data_folders["sample"]).shards())
        )
    )
    assert plan.count("ReadSchema") == 1
    assert "descriptionModule" not in plan
