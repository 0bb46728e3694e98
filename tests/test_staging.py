import pytest

from studymart.functions.dates import start_of_day
from studymart.marts.store import MartStore
from studymart.model.tables import (
    CONDITIONS,
    INTERVENTIONS,
    SITES,
    SPONSORS,
    STAGING_TABLES,
    LOAD_TIMESTAMP,
    STUDIES,
    STUDY_CONDITIONS,
    STUDY_INTERVENTIONS,
    STUDY_SITES,
    STUDY_SPONSORS,
)
from studymart.operators.incremental import is_after
from studymart.quality.checks import build_check_report
from studymart.quality.declared import MART_CHECKS
from studymart.quality.rules import (
    find_cardinality_violations,
    find_surrogate_key_mismatches,
)
from studymart.sources.folders import Folder
from studymart.sources.inputs import DataFolder
from studymart.staging.area import StagingArea, open_staging
from studymart.staging.normalize import normalize
from tests.support import (
    DAY,
    JULY,
    JUNE,
    NEXT_DAY,
    make_document,
    with_executor_failure,
    get_physical_plan,
    make_shard_rows,
    shards,
    staged,
    values,
)


def make_organization(name, org_class):
    return {"name": name, "class": org_class}


EDGE_CASE_PAGE = make_shard_rows(
    {
        "identificationModule": {"nctId": "NCT00000001", "briefTitle": "First copy"},
        "statusModule": {"overallStatus": "RECRUITING"},
        "designModule": {
            "studyType": "INTERVENTIONAL",
            "enrollmentInfo": {"count": 1000},
        },
        "eligibilityModule": {
            "minimumAge": "18 Years",
            "maximumAge": "N/A",
            "healthyVolunteers": False,
        },
        "sponsorCollaboratorsModule": {
            "leadSponsor": make_organization("Acme Pharma", "INDUSTRY"),
            "collaborators": [
                make_organization("Acme Pharma", "OTHER"),
                make_organization("Beta College", "OTHER"),
                make_organization("Beta College", "NIH"),
                make_organization("", None),
                None,
            ],
        },
        "conditionsModule": {"conditions": ["Asthma", "Asthma", "asthma", "", None]},
        "armsInterventionsModule": {
            "interventions": [
                {"type": "DRUG", "name": "Aspirin"},
                {"type": "DRUG", "name": "Aspirin", "description": "second"},
                {"name": "Aspirin"},
                {"type": "DEVICE"},
            ]
        },
        "contactsLocationsModule": {
            "locations": [
                {"city": "Paris", "country": "France"},
                {"facility": "Paris", "country": "France"},
                {"country": "France"},
                {
                    "facility": "Hôpital Nord",
                    "city": "Lyon",
                    "country": "France",
                    "geoPoint": {"lat": 45.75},
                },
            ]
        },
    },
    {
        "identificationModule": {"nctId": "NCT00000002", "briefTitle": "Unnamed lead"},
        "statusModule": {"overallStatus": "COMPLETED"},
        "designModule": {
            "studyType": "INTERVENTIONAL",
            "enrollmentInfo": {"count": 99},
        },
        "eligibilityModule": {"minimumAge": "72 Months", "maximumAge": "17 Years"},
        "sponsorCollaboratorsModule": {
            "leadSponsor": make_organization(None, "OTHER"),
            "collaborators": [make_organization("Gamma Fund", "OTHER")],
        },
        "conditionsModule": {"conditions": ["Asthma"]},
        "armsInterventionsModule": {"interventions": []},
    },
    {"identificationModule": {"nctId": "NCT00000003"}},
    {
        "identificationModule": {"nctId": ""},
        "conditionsModule": {"conditions": ["Dropped"]},
    },
    None,
    {
        "identificationModule": {
            "nctId": "NCT00000001",
            "briefTitle": "Second copy",
            "acronym": "LATE",
        },
        "statusModule": {"overallStatus": "TERMINATED"},
        "sponsorCollaboratorsModule": {
            "leadSponsor": make_organization("Acme Pharma", "FED")
        },
        "conditionsModule": {"conditions": ["COPD"]},
    },
)


class TestEdgeCasePage:
    @pytest.fixture(scope="class")
    @staticmethod
    def area(spark, tmp_path_factory):
        area = StagingArea(Folder(spark, str(tmp_path_factory.mktemp("staging"))))
        area.load_documents(shards(spark, reversed(EDGE_CASE_PAGE)).repartition(3))
        return area

    @pytest.fixture(scope="class")
    @staticmethod
    def marts(spark, area, tmp_path_factory):
        marts = MartStore(Folder(spark, str(tmp_path_factory.mktemp("marts"))))
        marts.refresh(area, start_of_day(DAY))
        return marts

    def test_study_deduplication_keeps_entire_first_record(self, area):
        assert values(
            area.staged(STUDIES),
            "nct_id",
            "brief_title",
            "acronym",
            "healthy_volunteers",
        ) == [
            ("NCT00000001", "First copy", None, False),
            ("NCT00000002", "Unnamed lead", None, None),
            ("NCT00000003", None, None, None),
        ]

    def test_entity_attributes_come_from_first_occurrence(self, area):
        sponsors = values(area.staged(SPONSORS), "sponsor_name", "sponsor_class")
        assert sponsors == [("Acme Pharma", "INDUSTRY"), ("Beta College", "OTHER")]
        interventions = values(
            area.staged(INTERVENTIONS), "intervention_type", "intervention_description"
        )
        assert interventions == [(None, None), ("DRUG", None)]
        assert values(area.staged(SITES), "facility_name", "city") == [
            (None, "Paris"),
            ("Hôpital Nord", "Lyon"),
        ]

    def test_entities_are_extracted_from_duplicate_documents(self, area):
        assert values(area.staged(CONDITIONS), "condition_name") == [
            "Asthma",
            "COPD",
            "asthma",
        ]

    def test_counts_and_skipped_documents_are_recorded(self, area):
        assert values(area.row_counts(), "table_name", "rows_in", "rows_loaded") == [
            ("conditions", 5, 3),
            ("interventions", 3, 2),
            ("sites", 3, 2),
            ("sponsors", 5, 2),
            ("studies", 4, 3),
            ("study_conditions", 5, 4),
            ("study_interventions", 3, 2),
            ("study_sites", 3, 2),
            ("study_sponsors", 5, 3),
        ]
        assert values(area.skipped_documents(), "row_in_page") == [3, 4]

    def test_surrogate_keys_match_recomputed_hashes(self, area):
        assert find_surrogate_key_mismatches(area).isEmpty()

    def test_snapshot_counts_sponsor_once_per_role(self, marts):
        snapshot_df = marts.snapshots.read().join(
            marts.read("dim_studies"), "study_key"
        )
        columns = (
            "nct_id",
            "age_group",
            "num_sponsors",
            "num_conditions",
            "num_interventions",
            "num_sites",
        )
        assert values(snapshot_df, *columns) == [
            ("NCT00000001", "Adults", 3, 3, 2, 2),
            ("NCT00000002", "Seniors", 0, 1, 0, 0),
            ("NCT00000003", "All Ages", 0, 0, 0, 0),
        ]

    def test_quality_checks_report_nulls_and_cardinality_violations(self, marts):
        report_df = build_check_report(
            {table.mart: marts.read(table.mart) for table in STAGING_TABLES},
            MART_CHECKS,
        )
        assert values(
            report_df.filter("NOT passed"), "check_name", "column_name", "failures"
        ) == [
            ("not_null", "brief_title", 1),
            ("not_null", "intervention_type", 1),
            ("not_null", "overall_status", 1),
        ]
        source_tables = (STUDIES, STUDY_SPONSORS, STUDY_CONDITIONS, STUDY_INTERVENTIONS)
        violations_df = find_cardinality_violations(
            *(marts.read(table.mart) for table in source_tables)
        )
        assert values(
            violations_df.join(marts.read("dim_studies"), "study_key"),
            "nct_id",
            "rule_name",
        ) == [
            ("NCT00000002", "exactly_one_lead"),
            ("NCT00000002", "interventional_has_intervention"),
            ("NCT00000003", "at_least_one_condition"),
            ("NCT00000003", "exactly_one_lead"),
        ]


def test_collaborators_are_kept_when_lead_sponsor_is_not_required(spark):
    assert "Gamma Fund" in values(
        normalize(shards(spark, EDGE_CASE_PAGE), SPONSORS, require_lead=False),
        "sponsor_name",
    )


@pytest.mark.parametrize("table", STAGING_TABLES, ids=lambda table: table.name)
def test_normalize_uses_one_pruned_scan_and_one_shuffle(spark, sample_data, table):
    normalized_df = normalize(
        DataFolder(spark, str(sample_data / "sf0.001")).shards(), table
    )
    assert normalized_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in table.schema
    ]
    plan = get_physical_plan(normalized_df)
    (read_schema,) = (
        line for line in plan.splitlines() if line.startswith("ReadSchema")
    )
    assert ("descriptionModule" in read_schema) == (table is STUDIES)
    assert ("locations" in read_schema) == (table in (SITES, STUDY_SITES))
    assert plan.count("hashpartitioning") == 1


def test_load_skips_already_loaded_days(spark, folder):
    area = StagingArea(folder)
    area.load_documents(shards(spark, make_shard_rows(make_document("A"))))
    two_day_rows = make_shard_rows(
        make_document("A"), make_document("B")
    ) + make_shard_rows(make_document("A"), day=NEXT_DAY)
    area.load_documents(shards(spark, two_day_rows))
    assert values(area.staged(STUDIES), "nct_id", LOAD_TIMESTAMP) == [
        ("A", start_of_day(DAY)),
        ("A", start_of_day(NEXT_DAY)),
    ]
    assert area.staged(SPONSORS).inputFiles() == []


def test_failed_load_is_not_published_and_can_be_retried(spark, folder):
    sites_df = staged(
        spark,
        SITES,
        {"site_key": "old"},
        *[{"site_key": "new", LOAD_TIMESTAMP: JULY}] * 2,
    )
    study_sites_df = staged(spark, STUDY_SITES, ("link", "study", "new", JULY))
    area = StagingArea(folder)
    area.append({SITES: sites_df}, [JUNE])

    with pytest.raises(Exception, match="made-up failure"):
        area.append(
            {SITES: sites_df, STUDY_SITES: with_executor_failure(study_sites_df)},
            [JULY],
        )
    assert values(area.staged(SITES), "site_key") == ["old"]
    assert any("/sites/" in path for path in area.unused_folders())

    area.append({SITES: sites_df, STUDY_SITES: study_sites_df})
    assert values(area.staged(SITES), "site_key", LOAD_TIMESTAMP) == [
        ("new", JULY),
        ("old", JUNE),
    ]
    assert area.staged(STUDY_SITES).count() == 1
    assert f"PartitionFilters: [isnotnull({LOAD_TIMESTAMP}" in get_physical_plan(
        area.staged(SITES).filter(is_after(LOAD_TIMESTAMP, JUNE))
    )


def test_history_path_is_persisted_and_cannot_be_changed(spark, folder, sample_data):
    history_path = str(sample_data / "sf0.001")
    StagingArea(folder).adopt_history(history_path)
    StagingArea(folder).adopt_history(f"{history_path}/")
    assert (
        open_staging(spark, folder.path).staged(SITES).count()
        == open_staging(spark, history_path).staged(SITES).count()
    )
    with pytest.raises(ValueError, match="already has its history"):
        StagingArea(folder).adopt_history(str(sample_data / "sf0.01"))
