import sys

import pytest

from studymart.llm import jobs
from studymart.llm.license_templates import NOTICES, Template
from studymart.llm.licenses import WORD_PATTERN, scan_licenses
from studymart.llm.statements import BASE_MENTIONS_SQL
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_match_sql,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import (
    capture_spark_events,
    get_physical_plan,
    count_queries_scanning_table,
    values,
)

LICENSE_NOTICE_TEXT = NOTICES[0].text


def collect_license_spans(spark, *texts: str) -> list[list[tuple]]:
    spans_expr = "transform(spans, span -> (span.name, span.first_word, span.last_word, round(span.similarity, 2)))"
    return [
        spans
        for _, spans in values(
            scan_licenses(create_documents_df(spark, enumerate(texts))),
            "doc_id",
            spans_expr,
        )
    ]


def test_job_matches_sql_without_python_udfs(spark, corpus_dir):
    result_df = jobs.license_scan(spark, corpus_dir)
    assert_columns_match_sql(result_df, BASE_MENTIONS_SQL, corpus_dir)
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def test_matches_every_mention_and_ignores_near_misses(spark):
    assert collect_license_spans(
        spark,
        "CC BY-NC cc_by_nc, (Cc/By/Nc)",
        "see: UNDER\nthe MIT-license",
        "under the mit licenses; under the mit éand license; under the MİT license; apache license version 20",
        "cc by",
    ) == [
        [("cc-by-nc-mention", start, start + 2, 1.0) for start in (0, 3, 6)],
        [("mit-mention", 1, 4, 1.0)],
        [],
        [],
    ]


def test_tokenization_avoids_character_ranges_and_translate(
    spark, corpus_dir, tmp_path
):
    events = capture_spark_events(
        spark, tmp_path, lambda: jobs.license_scan(spark, corpus_dir).collect()
    )
    assert not any(
        "translate(" in event.get("physicalPlanDescription", "") for event in events
    )
    assert "-" not in WORD_PATTERN


def test_scans_and_tokenizes_documents_once_without_python_udfs(
    spark, corpus_dir, tmp_path
):
    events = capture_spark_events(
        spark, tmp_path, lambda: jobs.license_scan(spark, corpus_dir).collect()
    )
    sql_start_events = (
        event for event in events if event["Event"].endswith("SQLExecutionStart")
    )
    plans = "".join(event["physicalPlanDescription"] for event in sql_start_events)
    assert (
        count_queries_scanning_table(events, "documents"),
        plans.count("regexp_extract_all("),
    ) == (1, 1)
    assert not any(
        node in plans
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def test_non_ascii_characters_do_not_split_words_or_match_ascii_letters(spark):
    all_chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    uppercase_chars = [letter for letter in all_chars if letter.lower() != letter]
    texts = [
        "".join(all_chars[128:]),
        "a".join(all_chars[:128]),
        " ".join(uppercase_chars),
    ]
    letter_templates = [
        Template(letter, letter, letter) for letter in "abcdefghijklmnopqrstuvwxyz"
    ]
    scanned_df = scan_licenses(
        create_documents_df(spark, enumerate(texts)), letter_templates, gram_words=1
    )
    actual = values(
        scanned_df,
        "doc_id",
        "n_words",
        "filter(spans, span -> span.name != 'a').first_word",
    )
    assert actual == [
        (0, 1, []),
        (1, 65, []),
        (2, len(uppercase_chars), list(range(1, 26))),
    ]


def test_template_matching_is_case_sensitive_for_non_ascii_letters(spark):
    docs_df = create_documents_df(
        spark, enumerate(["TOUS DROITS RéSERVéS", "TOUS DROITS RÉSERVÉS"])
    )
    scanned_df = scan_licenses(
        docs_df, [Template("droits", "all-rights-reserved", "Tous droits réservés")]
    )
    assert values(scanned_df, "doc_id", "size(spans)") == [(0, 1), (1, 0)]


def test_invalid_utf8_bytes_count_as_letters_and_preserve_separators(spark):
    text = b"a\xe2 b\xf0\x9f \xff CC BY-NC \xc3"  # Synthetic invalid UTF-8
    docs_df = spark.sql(f"SELECT 1L AS doc_id, string(X'{text.hex()}') AS text")
    assert values(scan_licenses(docs_df), "n_words", "spans.first_word") == [(7, [3])]


def test_merges_matches_across_diagonals_after_insertions_and_deletions(spark):
    edited_notice = LICENSE_NOTICE_TEXT.replace(
        "free of charge", "entirely free of charge"
    ).replace("associated documentation ", "")
    assert collect_license_spans(
        spark,
        f"{generate_text(1, 10)} {edited_notice} {generate_text(2, 10)}",
        f"{LICENSE_NOTICE_TEXT} {LICENSE_NOTICE_TEXT}",
    ) == [
        [("mit-grant", 10, 37, 0.9)],
        [("mit-grant", 0, 28, 1.0), ("mit-grant", 29, 57, 1.0)],
    ]


def test_candidate_band_with_enough_votes_can_fail_verification(spark):
    assert collect_license_spans(
        spark, " ".join(LICENSE_NOTICE_TEXT.split()[:20]) + " " + generate_text(3, 20)
    ) == [[]]


def test_returns_one_result_per_edge_case_row(spark):
    mention_row = (None, generate_text(9, 30_000) + " cc by nc")
    scanned_df = scan_licenses(
        create_edge_case_documents_df(spark, mention_row, mention_row, (6, "cc by nc"))
    )
    actual = values(scanned_df, "doc_id", "n_words", "spans.first_word")
    assert len(actual) == len(EDGE_CASE_ROWS) + 3
    assert [row for row in actual if row[2]] == [
        (None, 30_003, [30_000]),
        (None, 30_003, [30_000]),
        (6, 3, [0]),
    ]
    assert [row[:2] for row in actual if row[0] in (1, 2, 3)] == [
        (1, 0),
        (2, 0),
        (3, 0),
    ]


def test_handles_empty_input_and_rejects_short_template(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(
            create_documents_df(spark, []),
            [Template("short", "short", "public domain")],
        )
