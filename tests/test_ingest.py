import json
import os
import re
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from studymart.functions.unusual_json import simplify_json
from studymart.ingest import alignment
from studymart.ingest.alignment import (
    SchemaConflictError,
    read_aligned,
    scan_by_physical_schema,
)
from studymart.ingest.compaction import CompactedDocumentStore, compact_folders
from studymart.ingest.drift import profile_json_paths
from studymart.ingest.landing import LandingZone
from studymart.ingest.page_files import read_json_pages, read_parquet_pages
from studymart.ingest.pages import (
    decode_documents,
    decode_responses,
    explode_page_elements,
    validated_documents,
)
from studymart.ingest.shards import Field, read_day, select_fields, write_shards
from studymart.model.types import LONG, TEXT, struct_type
from studymart.sources.inputs import DataFolder
from tests.support import (
    DAY,
    NEXT_DAY,
    make_document,
    create_df,
    make_page_body,
    get_physical_plan,
    replies,
    make_response,
    make_shard_rows,
    shards,
    values,
)

NCT_ID_FIELD = "studies.protocolSection.identificationModule.nctId"
ENROLLMENT_COUNT_FIELD = "studies.protocolSection.designModule.enrollmentInfo.count"


def make_document_with_enrollment(nct_id, count):
    return make_document(nct_id, designModule={"enrollmentInfo": {"count": count}})


def write_with_inferred_schema(path, rows):
    """Write a Parquet file with a schema inferred from its rows, simulating a fetcher with no declared schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows), path)


class TestDecoding:
    def test_rejects_invalid_documents_with_reason(self, spark):
        # Synthetic malformed documents.
        outcomes = {
            "{bad": "unparsable",
            "": "unparsable",
            "[1]": "not_object",
            "null": "not_object",
            '"s"': "not_object",
            None: "not_object",
            "{}": "missing_id",
            '{"identificationModule": {"nctId": " "}}': "accepted",
        }
        raw_df = create_df(
            spark, [(text, text) for text in outcomes], "given string, protocol string"
        )
        assert (
            dict(values(decode_documents(raw_df, "protocol"), "given", "outcome"))
            == outcomes
        )

    def test_type_mismatch_nulls_only_affected_field(self, spark):
        mistyped_document = make_document("C", designModule=[1])
        body = make_page_body(
            make_document_with_enrollment("A", 120.0),
            make_document_with_enrollment("B", "many"),
            mistyped_document,
            make_document_with_enrollment("D", 3),
        )
        documents_df = validated_documents(replies(spark, make_response(1, 1, body)))
        assert values(documents_df, NCT_ID_FIELD, ENROLLMENT_COUNT_FIELD) == [
            ("A", 120),
            ("B", None),
            ("C", None),
            ("D", 3),
        ]

    def test_does_not_coerce_mismatched_types(self, spark):
        counts = [True, 120.7, 0.5, "12", 1e30, 120.0, 1e2, 2**62 + 1]
        body = make_page_body(
            *(
                make_document_with_enrollment(str(i), count)
                for i, count in enumerate(counts)
            )
        )
        actual = values(
            validated_documents(replies(spark, make_response(1, 1, body))),
            NCT_ID_FIELD,
            ENROLLMENT_COUNT_FIELD,
        )
        assert [count for _, count in actual] == [
            None,
            None,
            None,
            None,
            None,
            120,
            100,
            2**62 + 1,
        ]

        mistyped_document = {
            "identificationModule": {
                "nctId": "A",
                "briefTitle": {"text": "x"},
                "acronym": False,
            },
            "oversightModule": {
                "oversightHasDmc": 1,
                "isFdaRegulatedDrug": "true",
                "isFdaRegulatedDevice": False,
            },
            "conditionsModule": {"conditions": [["x"], "y"]},
            "contactsLocationsModule": {
                "locations": [{"geoPoint": {"lat": True, "lon": 4}}]
            },
        }
        section = (
            validated_documents(
                replies(spark, make_response(1, 1, make_page_body(mistyped_document)))
            )
            .first()
            .studies[0]
        )
        assert section.identificationModule == ("A", None, None, None, None)
        assert section.oversightModule == (None, None, False)
        assert section.conditionsModule.conditions == [None, "y"]
        assert section.contactsLocationsModule.locations[0].geoPoint == (None, 4.0)

    def test_preserves_documents_when_element_exceeds_parser_limits(self, spark):
        # Synthetic oversized JSON.
        oversized_document = make_document(
            "long", descriptionModule={"briefSummary": "x" * 21_000_000}
        )
        bodies = [make_page_body(make_document("A"), oversized_document, token="t")]
        for value in (
            "[" * 1100 + "]" * 1100,
            "[" * 50_000 + "]" * 50_000,
            "9" * 5000,
            '{"%s": 1}' % ("k" * 60_000),
        ):
            section = (
                '{"identificationModule": {"nctId": "odd", "acronym": %s}}' % value
            )
            bodies.append(
                make_page_body(make_document("A"), "HERE", section, token="t").replace(
                    '"HERE"', section
                )
            )
        responses_df = replies(
            spark, *(make_response(i, i, body) for i, body in enumerate(bodies))
        )
        summary_length = (
            "length(studies.protocolSection.descriptionModule.briefSummary)"
        )
        assert values(
            validated_documents(responses_df),
            NCT_ID_FIELD,
            "outcome",
            "next_page_token",
            summary_length,
        ) == [
            *[("A", "accepted", "t", None)] * 5,
            ("long", "accepted", "t", 21_000_000),
            *[("odd", "accepted", "t", None)] * 8,
        ]
        assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"

    def test_simplify_json_validates_deeply_nested_input(self):
        opening = '[{"a]": ' * 20_000
        closing = "}]" * 20_000
        assert simplify_json(f"{opening}1{closing}").startswith('[{"a]": [')
        for malformed in (
            f"{opening}NaN{closing}",
            f"{opening}1,{closing}",
            f"{opening}1{closing}]",
            f"{opening}1",
        ):
            assert simplify_json(malformed) is None

    @pytest.mark.parametrize("job", [validated_documents, profile_json_paths])
    def test_selects_latest_valid_response_without_shuffling_payloads(
        self, spark, sample_data, job
    ):
        plan = get_physical_plan(
            job(DataFolder(spark, str(sample_data / "sf0.01")).replies())
        )
        shuffle_inputs = " ".join(re.findall(r"\) Exchange\nInput .*", plan))
        assert not re.search("body|elements|page#", shuffle_inputs)

    def test_tolerates_duplicate_keys_and_unpaired_surrogates(self, spark):
        # Synthetic JSON that is unusual but valid.
        section = r'{"identificationModule": {"nctId": "first", "nctId": "last"}, "\ud800": 1}'
        responses_df = replies(
            spark,
            make_response(1, 1, '{"studies": [{"protocolSection": ' + section + "}]}"),
        )
        assert values(validated_documents(responses_df), NCT_ID_FIELD) == ["last"]
        assert "studies[].protocolSection.?" in values(
            profile_json_paths(responses_df), "path"
        )

    def test_parses_each_body_once_without_shuffle(self, spark, sample_data):
        plan = get_physical_plan(
            explode_page_elements(
                decode_responses(
                    DataFolder(spark, str(sample_data / "sf0.001")).replies()
                )
            )
        )
        assert plan.count("THEN body#") == 1
        assert "Exchange" not in plan

    def test_profile_distinguishes_integer_and_float_literals(self, spark):
        body = (
            '{"studies": [120, 120.0, 1e2, 100000000000000000000000, [[null]], "{}"]}'
        )
        assert values(
            profile_json_paths(replies(spark, make_response(1, 1, body))),
            "path",
            "json_type",
            "occurrences",
        ) == [
            ("studies", "array", 1),
            ("studies[]", "array", 1),
            ("studies[]", "float", 2),
            ("studies[]", "integer", 2),
            ("studies[]", "string", 1),
            ("studies[][]", "array", 1),
            ("studies[][][]", "null", 1),
        ]


class TestLanding:
    def test_reingesting_page_overwrites_only_that_page(self, spark, folder):
        zone = LandingZone(folder)
        initial_responses = [
            make_response(1, 1, make_page_body(make_document("A"), make_document("B"))),
            make_response(2, 2, make_page_body(make_document("C"))),
            make_response(3, 3, make_page_body(make_document("D"))),
            make_response(4, 1, make_page_body(make_document("E")), NEXT_DAY),
        ]
        zone.land(replies(spark, *initial_responses))
        refetched_responses = [
            make_response(5, 1, make_page_body(make_document("F"), None)),
            make_response(6, 2, None, http_status=500),
            make_response(7, 3, make_page_body()),
        ]
        zone.land(replies(spark, *initial_responses, *refetched_responses))

        assert values(zone.shards([DAY]), "page_no", NCT_ID_FIELD) == [
            (1, None),
            (1, "F"),
            (2, "C"),
        ]
        assert values(zone.shards([NEXT_DAY]), NCT_ID_FIELD) == ["E"]
        assert values(zone.pages([DAY]), "page_no", "fetch_id", "study_rows") == [
            (1, 5, 2),
            (2, 2, 1),
            (3, 7, 0),
        ]
        assert values(zone.bad_replies(), "fetch_id", "problem") == [(6, "http_error")]
        assert values(zone.rejects()) == [(DAY, 1, 1, "not_object")]

    def test_modified_json_file_overwrites_its_page(self, folder, tmp_path):
        zone = LandingZone(folder / "landing")
        page_path = tmp_path / "pages" / str(DAY) / "12.json"
        page_path.parent.mkdir(parents=True)
        for mtime, nct_id in ((1_000, "old"), (2_000, "new")):
            page_path.write_text(
                make_page_body(make_document(nct_id)).replace(",", ",\n")
            )
            os.utime(page_path, (mtime, mtime))
            zone.land(read_json_pages(folder / "pages"))
        assert values(zone.shards(), "ingest_date", "page_no", NCT_ID_FIELD) == [
            (DAY, 12, "new")
        ]


class TestShardFolders:
    def test_scan_prunes_partitions_and_nested_columns(self, spark, folder):
        write_shards(
            shards(
                spark,
                make_shard_rows(make_document("A"))
                + make_shard_rows(make_document("B"), day=NEXT_DAY),
            ),
            folder,
        )
        fields = {
            "id": Field("identificationModule.nctId"),
            "phase": Field("designModule.phase", "NA"),
        }
        selected_df = select_fields(read_day(folder, DAY), fields)
        assert values(selected_df) == [(1, 0, "A", "NA")]
        assert all(f"ingest_date={DAY}" in path for path in selected_df.inputFiles())
        assert (
            "protocolSection:struct<identificationModule:struct<nctId:string>>>"
            in get_physical_plan(selected_df)
        )
        assert read_day(folder, date(2000, 1, 1)).isEmpty()

    def test_compaction_preserves_rows_and_source_shards(
        self, spark, folder, tmp_path, sample_data
    ):
        shards_df = DataFolder(spark, str(sample_data / "sf0.001")).shards()
        write_shards(shards_df, folder / "shards", rows_per_file=10)
        shard_files = sorted((tmp_path / "shards").rglob("*.parquet"))
        (shard_files[0].parent / "notes.txt").write_text("not a shard")
        store = CompactedDocumentStore(folder / "compacted")
        compact_folders(folder / "shards", store)

        assert sorted(
            map(repr, store.read().select(shards_df.columns).collect())
        ) == sorted(map(repr, shards_df.collect()))
        assert len(store.read().inputFiles()) == len(store.days()) < len(shard_files)
        assert sorted((tmp_path / "shards").rglob("*.parquet")) == shard_files

    def test_compaction_respects_rows_per_file_limit(self, spark, folder):
        store = CompactedDocumentStore(folder)
        store.replace(shards(spark, make_shard_rows(*[None] * 5)), rows_per_file=2)
        assert len(store.read().inputFiles()) == 3

    def test_recompaction_overwrites_only_target_partition(self, spark, folder):
        root = folder / "shards"
        store = CompactedDocumentStore(folder / "compacted")
        write_shards(
            shards(
                spark,
                make_shard_rows(make_document("A"))
                + make_shard_rows(make_document("B"), day=NEXT_DAY),
            ),
            root,
        )
        compact_folders(root, store)
        write_shards(
            shards(spark, make_shard_rows(make_document("C"), page_no=2)), root
        )
        compact_folders(root, store, [DAY])
        assert values(store.read(), NCT_ID_FIELD) == ["A", "B", "C"]
        assert values(store.read([NEXT_DAY]), NCT_ID_FIELD) == ["B"]

    def test_compacting_empty_partition_writes_no_output(self, folder, tmp_path):
        (tmp_path / "shards" / f"ingest_date={DAY}").mkdir(parents=True)
        compact_folders(folder / "shards", CompactedDocumentStore(folder / "compacted"))
        assert not (tmp_path / "compacted").exists()

    def test_failed_compaction_publishes_no_partitions(self, spark, folder, tmp_path):
        write_shards(
            shards(spark, make_shard_rows(make_document("A"))), folder / "shards"
        )
        # Simulate a corrupt Parquet file.
        (tmp_path / "shards" / f"ingest_date={DAY}" / "broken.parquet").write_text(
            "this is not a Parquet file"
        )
        store = CompactedDocumentStore(folder / "compacted")
        with pytest.raises(Exception, match="broken.parquet"):
            compact_folders(folder / "shards", store)
        assert store.days() == []


class TestAlignment:
    SCHEMA = struct_type(id=TEXT, doc=struct_type(count=LONG, note=TEXT))

    def test_fields_are_matched_by_name_and_cast(self, folder, tmp_path):
        write_with_inferred_schema(
            tmp_path / "1.parquet", [{"id": "plain", "doc": {"count": 1, "note": "n"}}]
        )
        write_with_inferred_schema(
            tmp_path / "2.parquet",
            [{"doc": {"extra": True, "count": 2}, "id": "reordered"}],
        )
        write_with_inferred_schema(
            tmp_path / "3.parquet",
            [{"id": "double", "doc": {"count": 3.0}}, {"id": "null", "doc": None}],
        )
        write_with_inferred_schema(
            tmp_path / "4.parquet",
            [{"id": "untyped", "doc": {"count": 4, "note": None}}],
        )
        assert values(
            read_aligned(folder, self.SCHEMA),
            "id",
            "doc.count",
            "doc.note",
            "doc IS NULL",
        ) == [
            ("double", 3, None, False),
            ("null", None, None, True),
            ("plain", 1, "n", False),
            ("reordered", 2, None, False),
            ("untyped", 4, None, False),
        ]
        assert len(scan_by_physical_schema(folder, self.SCHEMA)) == 3

    def test_schema_discovery_reads_only_footers_unless_arrow_cannot_open_storage(
        self, folder, tmp_path, configure, monkeypatch
    ):
        for name, count in (
            ("all alike/1", 1),
            ("all alike/2", 2),
            ("mixed/3", 3),
            ("mixed/4", 4.0),
            ("5", 5.0),
        ):
            write_with_inferred_schema(
                tmp_path / f"{name}.parquet", [{"doc": {"count": count}}]
            )
        with monkeypatch.context() as patch:
            patch.setattr(alignment, "arrow_can_open", lambda location: False)
            assert values(read_aligned(folder, self.SCHEMA), "doc.count") == [
                1,
                2,
                3,
                4,
                5,
            ]
        configure({"spark.sql.sources.binaryFile.maxLength": "10"})
        assert values(read_aligned(folder, self.SCHEMA), "doc.count") == [1, 2, 3, 4, 5]

    def test_reads_daily_files_and_json_encoded_sections(self, folder, tmp_path):
        # Includes a synthetic malformed section.
        sections = [json.dumps(make_document_with_enrollment("A", 5)), "{cut", None]
        write_with_inferred_schema(
            tmp_path / str(DAY) / "4.parquet",
            [{"studies": {"protocolSection": text}} for text in sections],
        )
        daily_file = tmp_path / str(NEXT_DAY) / f"studies - {NEXT_DAY}.parquet"
        write_with_inferred_schema(
            daily_file,
            [{"studies": {"protocolSection": make_document_with_enrollment("B", 6)}}],
        )
        assert values(
            read_parquet_pages(folder),
            "ingest_date",
            "page_no",
            "row_in_page",
            NCT_ID_FIELD,
            ENROLLMENT_COUNT_FIELD,
        ) == [
            (DAY, 4, 0, "A", 5),
            (DAY, 4, 1, None, None),
            (DAY, 4, 2, None, None),
            (NEXT_DAY, 1, 0, "B", 6),
        ]

    def test_schema_conflict_reports_file_and_writes_no_output(self, folder, tmp_path):
        partition_dir = tmp_path / "shards" / f"ingest_date={DAY}"
        write_with_inferred_schema(partition_dir / "1.parquet", [{"doc": {"count": 1}}])
        write_with_inferred_schema(partition_dir / "2.parquet", [{"doc": "text"}])
        with pytest.raises(SchemaConflictError, match="2.parquet"):
            compact_folders(
                folder / "shards",
                CompactedDocumentStore(folder / "compacted"),
                schema=self.SCHEMA,
            )
        assert not (tmp_path / "compacted").exists()

    def test_derives_ingest_date_and_page_number_from_file_path(self, folder, tmp_path):
        rows = [
            {
                "studies": {
                    "protocolSection": make_document_with_enrollment(nct_id, 5)
                },
                "nextPageToken": "t",
            }
            for nct_id in "AB"
        ]
        write_with_inferred_schema(tmp_path / str(DAY) / "2.parquet", rows)
        write_with_inferred_schema(
            tmp_path / str(NEXT_DAY) / "10.parquet",
            [{"studies": {"protocolSection": make_document_with_enrollment("C", 7.0)}}],
        )
        columns = (
            "ingest_date",
            "page_no",
            "row_in_page",
            "next_page_token",
            NCT_ID_FIELD,
            ENROLLMENT_COUNT_FIELD,
        )
        assert values(read_parquet_pages(folder), *columns) == [
            (DAY, 2, 0, "t", "A", 5),
            (DAY, 2, 1, "t", "B", 5),
            (NEXT_DAY, 10, 0, None, "C", 7),
        ]
