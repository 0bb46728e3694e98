"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import to_multiset, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# The operators' output and intermediate column names, with case varied where useful to test case-insensitive conflicts.
CONFLICTING_COLUMN_NAMES = (
    "row key Size words word position gram document digest owner block spans kept n_words n_bytes ids decoded copies "
    "target cell ranking region weight score number rare token count start part identity fingerprint _route _rank a.b"
).split()


def generate_text(seed: int, word_count: int, vocabulary_size: int = 5000) -> str:
    """Generate a text of random pseudo-words. Texts from different seeds share almost no passages."""
    word_ids = random.Random(seed).choices(range(vocabulary_size), k=word_count)
    return " ".join(
        "".join("etaoinshrd"[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \t\n\v\f\r ", "en", "a", 7),
    (4, "One", None, "b", 3),
    (
        5,
        "ÉCOLE İstanbul Kelvin naïve 漢字 \U0001f600 a b \x00 nul ▁mark  two  spaces "
        * 4,
        "fr",
        None,
        1,
    ),
    (6, generate_text(6, 60), "en", "a", 1),
    (6, generate_text(6, 60), "en", "a", 1),
    (6, generate_text(7, 40), "en", "b", 1),
    (None, generate_text(6, 60), "en", "b", 1),
    (None, generate_text(8, 30), "en", None, 1),
    (None, None, None, None, None),
    (-9, generate_text(9, 30_000), "en", "c", 1),
    (1 << 62, "x" * 20_000, "en", "c", 1),
]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def create_edge_case_documents_df(spark: SparkSession, *extra_rows: tuple) -> DataFrame:
    """Create documents with nulls, empty and long texts, duplicate rows and IDs, and conflicting column names."""
    return with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, *extra_rows]).repartition(3)
    )


def assert_columns_match_sql(
    actual: DataFrame, sql: str, data_dir: str, **tables
) -> None:
    """Assert that ``actual`` matches the DuckDB query result on the columns the query returns, ignoring row order."""
    connection = duckdb.connect()
    for name in ("documents", "conversations"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    for name, table in tables.items():
        connection.register(name, table)
    expected = connection.sql(sql)
    assert to_multiset(actual.select(expected.columns).collect()) == to_multiset(
        expected.fetchall()
    )
