from datetime import date
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from studymart.functions.ages import age_group, parse_age_years
from studymart.functions.columns import get_nested_field
from studymart.functions.dates import (
    date_key,
    month_number,
    month_start,
    parse_partial_date,
)
from studymart.functions.json import parse_json
from studymart.functions.keys import snapshot_key, surrogate_key
from studymart.functions.studies import duration_months, enrollment_category, is_active
from studymart.functions.text import normalize_text, normalize_text_unaccented
from tests.support import create_df


@pytest.fixture
def check(spark):
    def assert_expression_results(expression, schema: str, cases: dict):
        inputs = [value if isinstance(value, tuple) else (value,) for value in cases]
        results = [
            row[0]
            for row in create_df(spark, inputs, schema).select(expression).collect()
        ]
        assert dict(zip(cases, results)) == cases

    return assert_expression_results


def test_surrogate_key_skips_nulls_but_keeps_empty_strings(check):
    cases = {
        ("NCT00000001", None, None): "11c9f43908e5ecb1",
        ("11c9f43908e5ecb1", "8fdada768775711d", "lead"): "bc772124549d1479",
        (None, "Paris", "France"): "1202184e4c433c0d",
        ("Paris", None, "France"): "1202184e4c433c0d",
        ("", "Paris", "France"): "035b4ce632cdbd93",
        ("Hôpital Nord", "Lyon", "France"): "51bf37e68a3ca1b9",
        (None, None, None): md5(b"").hexdigest()[:16],
    }
    check(surrogate_key("a", "b", "c"), "a string, b string, c string", cases)


def test_snapshot_key_treats_null_as_empty(check):
    cases = {
        (date(2025, 10, 8), "11c9f43908e5ecb1"): "156dc7a7c2b921bd156c2d0a541b0eb0",
        (date(2025, 10, 8), None): md5(b"2025-10-08|").hexdigest(),
    }
    check(snapshot_key("day", "key"), "day date, key string", cases)


def test_parse_age_uses_first_token_and_ignores_unit(check):
    valid = {
        "18 Years": 18,
        "72 Months": 72,
        "0 Days": 0,
        "65": 65,
        " +7\tYears": 7,
        "-1 Years": -1,
        "18 Years": 18,
    }
    invalid = dict.fromkeys(
        ["N/A", "", None, "1.5 Years", "18Years", "2147483648 Years", "１８ Years"]
    )
    check(parse_age_years("text"), "text string", valid | invalid)


def test_unit_aware_age_rounds_down_to_whole_years(check):
    cases = {
        "72 Months": 6,
        "1 month": 0,
        "-1 Month": -1,
        "104 WEEKS": 2,
        "729 Days": 1,
        "9000 Hours": 0,
        "5 Moons": 5,
    }
    check(
        parse_age_years("text", unit_aware=True),
        "text string",
        cases | {"N/A Hours": None},
    )


def test_age_group_uses_first_matching_rule(check):
    cases = {
        (65, None): "Seniors",
        (64, None): "Adults",
        (18, 17): "Adults",
        (None, 17): "Pediatric",
        (17, 18): "All Ages",
        (None, None): "All Ages",
    }
    check(age_group("low", "high"), "low int, high int", cases)


@pytest.mark.parametrize("full_dates", [False, True])
def test_parse_partial_date_accepts_only_valid_dates(check, full_dates):
    invalid = dict.fromkeys(
        [
            "2020",
            "2020-13",
            "2023-02-30",
            "2020-03\n",
            " 2020-03",
            "0000-01",
            "2020-3",
            "",
            None,
        ]
    )
    leap_day = date(2024, 2, 29) if full_dates else None
    valid = {
        "2020-03": date(2020, 3, 1),
        "0001-01": date(1, 1, 1),
        "2024-02-29": leap_day,
    }
    check(parse_partial_date("text", full_dates), "text string", valid | invalid)


def test_date_key_and_month_number_conversions(check):
    check(
        date_key("day"),
        "day date",
        {date(2025, 10, 8): 20251008, date(999, 1, 2): 9990102},
    )
    month_starts = {date(2025, 12, 31): date(2025, 12, 1), date(1, 1, 9): date(1, 1, 1)}
    check(month_start(month_number("day")), "day date", month_starts)


def test_duration_counts_calendar_months(check):
    cases = {
        ("2020-01-31", "2020-03-01"): 2,
        ("2020-03", "2019-12"): -3,
        ("2020", "2021-01"): None,
    }
    check(duration_months(), "start_date string, completion_date string", cases)


def test_enrollment_category_boundaries(check):
    cases = {
        None: "Unknown",
        -1: "Unknown",
        0: "Unknown",
        1: "Small",
        99: "Small",
        100: "Medium",
        999: "Medium",
    }
    check(enrollment_category(), "enrollment_count bigint", cases | {1000: "Large"})


def test_is_active_never_returns_null(check):
    cases = {
        "RECRUITING": True,
        "ENROLLING_BY_INVITATION": True,
        "Recruiting": False,
        "COMPLETED": False,
        None: False,
    }
    check(is_active(), "overall_status string", cases)


def test_parse_json_requires_single_top_level_value(spark):
    valid = {' {"a": 1}\n': '{"a":1}', "null": "null", '"s"': '"s"', "[1]": "[1]"}
    # Synthetic malformed JSON.
    invalid = dict.fromkeys(
        [
            "",
            " ",
            "{bad",
            '{"a": 1} x',
            '{"a": 1}}',
            "1, 2",
            "[1]]}",
            "{'a': 1}",
            "NaN",
            None,
        ]
    )
    parsed_df = parse_json(
        create_df(spark, zip(valid | invalid), "text string"), "text", "value"
    )
    assert (
        dict(parsed_df.select("text", F.to_json("value")).collect()) == valid | invalid
    )


def test_normalize_text_preserves_unicode_letters_and_digits(check):
    check(
        normalize_text("text"),
        "text string",
        {" Acme, Inc. ": "acmeinc", "SANTÉ 医大 ２": "santé医大２", "½ ™": ""},
    )
    check(
        normalize_text_unaccented("text"),
        "text string",
        {"HÔPITAL": "hopital", "Hôpital": "hopital"},
    )


def test_nested_field_defaults_replace_only_missing_values(spark):
    df = create_df(
        spark,
        [({"flag": False, "text": ""},), (None,)],
        "doc struct<flag: boolean, text: string>",
    )
    path_defaults = [
        ("doc.flag", True),
        ("doc.text", "x"),
        ("doc.absent", "x"),
        ("doc.text.deeper", None),
    ]
    actual = df.select(
        *(get_nested_field(df.schema, path, default) for path, default in path_defaults)
    ).collect()
    assert [tuple(row) for row in actual] == [
        (False, "", "x", None),
        (True, "x", "x", None),
    ]
