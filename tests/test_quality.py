from collections import Counter

import pytest

from studymart.quality import checks
from studymart.quality.checks import (
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
    UniqueCombination,
)
from studymart.quality.declared import MART_CHECKS
from tests.support import create_df, get_physical_plan, values

CHECKS = [
    Unique("child", "id"),
    Unique("child", "colour"),
    NotNull("child", "colour"),
    AcceptedValues("child", "colour", ("red", "it's blue")),
    Relationship("child", "parent_id", "parent"),
    UniqueCombination("child", "parent_id,colour"),
]


@pytest.fixture
def tables(spark):
    child_rows = zip(
        range(1, 8),
        [7, 7, 8, 8, None, None, 9],
        ["red", "red", "Red", "", None, None, "Red"],
    )
    return {
        "child": create_df(spark, child_rows, "id int, parent_id int, colour string"),
        "parent": create_df(spark, [(7,), (7,), (9,), (10,), (None,)], "parent_id int"),
    }


def test_star_schema_has_73_distinct_checks():
    assert len(set(MART_CHECKS)) == len(MART_CHECKS)
    counts_by_type = Counter(check.name for check in MART_CHECKS)
    assert counts_by_type == {
        "not_null": 39,
        "unique": 12,
        "accepted_values": 11,
        "relationships": 8,
        "unique_combination": 3,
    }


def test_report_counts_failures_for_each_check_type(tables):
    report_df = checks.build_check_report(tables, CHECKS)
    assert values(report_df, "check_name", "column_name", "failures", "passed") == [
        ("accepted_values", "colour", 2, False),
        ("not_null", "colour", 2, False),
        ("relationships", "parent_id", 2, False),
        ("unique", "colour", 2, False),
        ("unique", "id", 0, True),
        ("unique_combination", "parent_id,colour", 2, False),
    ]
    assert "Join" not in get_physical_plan(report_df)


def test_violations_include_invalid_values(tables):
    violations_df = checks.find_violations(tables, CHECKS[3:5])
    assert values(violations_df, "check_name", "values[0]", "n_records") == [
        ("accepted_values", "", 1),
        ("accepted_values", "Red", 2),
        ("relationships", "8", 2),
    ]


def test_finds_null_and_orphan_rows(tables):
    assert values(checks.find_null_rows(tables, [CHECKS[2]]), "row_key") == [5, 6]
    assert values(
        checks.find_orphan_rows(tables, [CHECKS[4]]), "row_key", "missing_key"
    ) == [(3, 8), (4, 8)]
