from pathlib import Path

import pytest

from studymart.cli import main
from studymart.ingest.status import FAILURE, IN_PROGRESS, SUCCESS
from studymart.model.documents import SHARD_SCHEMA
from studymart.model.tables import STUDIES
from studymart.model.types import struct_type
from studymart.plans.nightly import Stage, Warehouse
from tests.support import (
    DAY,
    NEXT_DAY,
    make_document,
    with_executor_failure,
    create_df,
    make_page_body,
    replies,
    make_response,
    make_shard_rows,
    values,
    write_parquet,
)


def list_layer_paths(folder: Path, *layers: str) -> set[Path]:
    return {path for layer in layers for path in (folder / layer).rglob("*")}


def test_run_requires_stages_and_their_inputs(folder):
    with pytest.raises(ValueError, match="at least one"):
        Warehouse(folder).run([])
    with pytest.raises(ValueError, match="needs replies"):
        Warehouse(folder).run([Stage.EXTRACT])


def test_nightly_runs_recover_from_failure_and_are_idempotent(spark, folder, tmp_path):
    first_response = make_response(
        1, 1, make_page_body(make_document("A", "RECRUITING", ["North", "South"]))
    )
    Warehouse(folder).run(Stage, replies(spark, first_response))

    updated_body = make_page_body(
        make_document("A", "COMPLETED", ["South", "West"]), make_document("B")
    )
    all_responses_df = replies(
        spark,
        first_response,
        make_response(2, 1, updated_body, NEXT_DAY),
        make_response(3, 2, updated_body, NEXT_DAY),
    )
    with pytest.raises(Exception, match="made-up failure"):
        Warehouse(folder).run(Stage, with_executor_failure(all_responses_df))
    for stage in Stage:
        Warehouse(folder).run([stage], all_responses_df)

    warehouse = Warehouse(folder)
    assert warehouse.extraction_log.history() == [
        IN_PROGRESS,
        SUCCESS,
        IN_PROGRESS,
        FAILURE,
        IN_PROGRESS,
        SUCCESS,
    ]
    assert values(warehouse.landing.ledger(), "fetch_id") == [1, 2, 3]
    history = values(
        warehouse.marts.snapshots.read(),
        "snapshot_date_key",
        "overall_status",
        "num_sites",
    )
    assert history == [
        (20251007, "RECRUITING", 2),
        (20251008, None, 0),
        (20251008, "COMPLETED", 3),
    ]

    assert values(spark.sql("SELECT nct_id, overall_status FROM dim_studies")) == [
        ("A", "COMPLETED"),
        ("B", None),
    ]
    monthly_df = spark.sql(
        "SELECT snapshot_date_key, overall_status, num_sites FROM fact_study_snapshot_monthly"
    )
    assert values(monthly_df) == [(20251001, "RECRUITING", 2)]
    warehouse.run(
        [Stage.MARTS], holidays=create_df(spark, [(DAY,)], "holiday_date date")
    )
    date_join = "fact_study_snapshot JOIN dim_date ON snapshot_date_key = date_key"
    days_df = spark.sql(f"SELECT DISTINCT day_name, is_holiday FROM {date_join}")
    assert values(days_df) == [("Tuesday", True), ("Wednesday", False)]

    layers = (
        "landing",
        "compacted",
        "staging",
        "marts/fact_study_site",
        "marts/fact_study_snapshot",
    )
    paths_before = list_layer_paths(tmp_path, *layers)
    warehouse.run(Stage, all_responses_df)
    assert list_layer_paths(tmp_path, *layers) == paths_before


def test_late_pages_log_warning_and_load_once_on_request(
    spark, folder, tmp_path, caplog
):
    responses = [
        make_response(
            1,
            1,
            make_page_body(
                make_document("A", "RECRUITING", ["North"]), make_document(None), None
            ),
        ),
        make_response(2, 2, None, http_status=500),
        make_response(
            3, 1, make_page_body(make_document("B", "COMPLETED", ["South"])), NEXT_DAY
        ),
    ]
    late_response = make_response(
        4,
        2,
        make_page_body(
            make_document("B", "RECRUITING", ["West"]),
            make_document("C", "RECRUITING", ["East"]),
        ),
    )
    warehouse = Warehouse(folder)
    all_responses_df = replies(spark, *responses, late_response)
    warehouse.run(Stage, replies(spark, *responses))
    assert "2 documents were rejected" in caplog.text
    assert warehouse.late_pages().isEmpty()

    warehouse.run([Stage.EXTRACT, Stage.LOAD], all_responses_df)
    assert "1 pages came after their day was loaded" in caplog.text
    assert values(warehouse.late_pages()) == [(DAY, 2, 4)]
    assert values(warehouse.staging.staged(STUDIES), "nct_id") == ["A", "B"]

    Warehouse(folder).run([Stage.LOAD], load_late_pages=True)
    Warehouse(folder).run([Stage.MARTS])
    assert values(warehouse.staging.staged(STUDIES), "nct_id") == ["A", "B", "B", "C"]
    assert warehouse.staging.skipped_documents().count() == 2
    star_join = "fact_study_site LEFT JOIN dim_studies USING (study_key) LEFT JOIN dim_sites USING (site_key)"
    assert values(
        spark.sql(f"SELECT nct_id, overall_status, facility_name FROM {star_join}")
    ) == [
        ("A", "RECRUITING", "North"),
        ("B", "COMPLETED", "South"),
        ("B", "COMPLETED", "West"),
        ("C", "RECRUITING", "East"),
    ]

    layers = ("landing", "compacted", "staging", "marts/fact_study_site")
    paths_before = list_layer_paths(tmp_path, *layers)
    warehouse.run(Stage, all_responses_df, load_late_pages=True)
    assert list_layer_paths(tmp_path, *layers) == paths_before


def test_imports_parquet_page_archive(spark, folder, tmp_path):
    page_schema = struct_type(studies=SHARD_SCHEMA["studies"].dataType)
    write_parquet(
        tmp_path / "archive" / str(DAY) / "3.parquet",
        make_shard_rows(make_document("A")),
        page_schema,
    )
    assert (
        main(["import-pages", str(tmp_path / "warehouse"), str(tmp_path / "archive")])
        == 0
    )
    assert values(
        Warehouse(folder / "warehouse").compacted.read(), "ingest_date", "page_no"
    ) == [(DAY, 3)]


def test_cli_runs_pipeline_checks_and_reports(spark, tmp_path, capsys):
    page_path = tmp_path / "pages" / str(DAY) / "1.json"
    page_path.parent.mkdir(parents=True)
    page_path.write_text(make_page_body(make_document("A", "RECRUITING", ["North"])))
    warehouse_path = str(tmp_path / "warehouse")
    report_path = str(tmp_path / "report")

    assert main(["land", warehouse_path, "--json-pages", str(tmp_path / "pages")]) == 0
    assert (
        main(
            [
                "nightly",
                warehouse_path,
                "--json-pages",
                str(tmp_path / "pages"),
                "--stages",
                "extract",
                "load",
            ]
        )
        == 0
    )
    assert main(["nightly", warehouse_path]) == 0
    assert main(["check", warehouse_path]) == 1
    assert main(["unused", warehouse_path]) == 0
    assert (
        capsys.readouterr().out
        == "dim_studies: not_null of brief_title has 1 failures\n"
    )

    assert (
        main(["problems", warehouse_path, "rejects"])
        == main(["problems", warehouse_path, "late-pages"])
        == 0
    )
    assert main(["sql", warehouse_path, "SELECT facility_name FROM dim_sites"]) == 0
    assert "North" in capsys.readouterr().out

    options = ["--run-time", "2026-01-02", "--save", report_path]
    assert (
        main(["run", "fact_study_snapshot", f"{warehouse_path}/staging", *options]) == 0
    )
    assert values(
        spark.read.parquet(report_path), "snapshot_date_key", "num_sites"
    ) == [(20260102, 1)]
