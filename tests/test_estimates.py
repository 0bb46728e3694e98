"""Compare approximate reports against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from studymart.analytics import jobs, sketches
from tests import brute_force
from tests.support import create_duckdb_connection, values


@pytest.fixture(params=["large", "hostile"])
def data_dir(request, sample_data, data_folders):
    return (
        str(sample_data / "sf0.1")
        if request.param == "large"
        else data_folders["hostile"]
    )


def latest(table: str, key: str) -> str:
    return f"(FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY etl_created_at DESC) = 1)"


def test_country_reach_is_within_five_percent(spark, data_dir):
    exact = create_duckdb_connection(data_dir).sql(f"""
        SELECT country, date_trunc('month', link.etl_created_at)::DATE AS month,
               count(*), count(DISTINCT study_key), count(DISTINCT site_key)
        FROM stg_study_sites link JOIN {latest("stg_sites", "site_key")} USING (site_key)
        WHERE country <> '' GROUP BY CUBE (country, month)""")
    expected = {
        row[:2]: (row[2], *(pytest.approx(n, rel=0.05, abs=2) for n in row[3:]))
        for row in exact.fetchall()
    }
    assert {
        row[:2]: row[2:] for row in values(jobs.approx_country_reach(spark, data_dir))
    } == expected


def test_approx_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    exact = create_duckdb_connection(data_dir).sql(
        f"""
        SELECT study_type, primary_purpose, list(enrollment_count ORDER BY enrollment_count)
        FROM {latest("stg_studies", "study_key")} WHERE enrollment_count > 0 GROUP BY ALL"""
    )
    groups = {row[:2]: row[2] for row in exact.fetchall()}
    estimates = values(jobs.approx_enrollment_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(enrollments) for key, enrollments in groups.items()
    }
    for row in estimates:
        enrollments = groups[row[:2]]
        for quantile, estimate in zip((0.25, 0.5, 0.9, 0.99), row[3:]):
            ranks = range(
                bisect_left(enrollments, estimate) + 1,
                bisect_right(enrollments, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * len(enrollments)) <= 0.005 * len(enrollments) + 1
                for rank in ranks
            )


def test_finds_frequent_sites_when_cardinality_exceeds_sketch_capacity(spark):
    site_expr = "if(id % 3 = 0, 'hot', if(id % 240 = 1, 'above', if(id % 510 = 2, 'below', string(id))))"
    df = spark.range(600_000).selectExpr(
        "timestamp_ntz '2025-07-01' AS etl_created_at", f"{site_expr} AS site_key"
    )
    actual = dict(values(sketches.find_frequent_sites(df), "site_key", "approx_rows"))
    assert actual == pytest.approx({"hot": 200_000, "above": 2_500}, abs=600)


@pytest.mark.parametrize("data", ["sample", "hostile"])
def test_sponsor_influence_matches_page_rank_on_collaboration_graph(
    spark, data_folders, data
):
    links = latest("stg_study_sponsors", "study_sponsor_key")
    connection = create_duckdb_connection(data_folders[data])
    sponsors = [
        key
        for (key,) in connection.sql(
            f"SELECT DISTINCT sponsor_key FROM {links}"
        ).fetchall()
    ]
    edges = connection.sql(
        f"""
        SELECT a.sponsor_key, b.sponsor_key, count(DISTINCT study_key) FROM {links} a JOIN {links} b USING (study_key)
        WHERE a.is_collaborator AND b.is_lead AND a.sponsor_key <> b.sponsor_key GROUP BY ALL"""
    )
    expected = brute_force.page_rank(
        sponsors, {(src, dst): weight for src, dst, weight in edges.fetchall()}
    )
    assert dict(
        values(jobs.sponsor_influence(spark, data_folders[data]))
    ) == pytest.approx(expected, rel=1e-9)
