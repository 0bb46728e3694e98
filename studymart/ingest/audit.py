"""Completeness audits for each day's extraction: missing, duplicate and failed pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studymart.functions.columns import is_distinct_from
from studymart.ingest.pages import decode_responses
from studymart.model.documents import PAGE_COLUMNS
from studymart.operators.joins import skew_join
from studymart.operators.rows import union_all
from studymart.operators.sequences import with_previous
from studymart.sources.scratch import materialize

# Expand gaps in buckets, so an outlier page number does not produce one huge array.
_PAGES_PER_BUCKET = 65_536


def audit_page_sequence(responses_df: DataFrame) -> DataFrame:
    """Check each page with a valid response for a preceding gap, a pagination token mismatch and duplicate content.

    Each page is compared with the nearest preceding page of the same day that has a valid response. Response bodies
    are reduced to SHA-256 digests before any shuffle.
    """
    is_valid = F.isnull("problem")
    details = F.struct(
        "page_token", "next_page_token", F.sha2("body", 256).alias("digest")
    )
    pages_df = materialize(
        decode_responses(responses_df)
        .select(
            *PAGE_COLUMNS,
            F.when(is_valid, F.col("fetch_id")).alias("good_fetch_id"),
            details.alias("details"),
        )
        .groupBy(*PAGE_COLUMNS)
        .agg(
            F.max_by("details", "good_fetch_id").alias("kept"),
            F.count("*").alias("replies"),
            F.count_if(F.isnull("good_fetch_id")).alias("bad_replies"),
        )
        .filter("bad_replies < replies")
        .select(*PAGE_COLUMNS, "kept.*", "replies", "bad_replies")
    )
    first_seen_df = pages_df.groupBy("ingest_date", "digest").agg(
        F.min("page_no").alias("original")
    )
    with_previous_df = with_previous(
        pages_df, ["ingest_date"], "page_no", ["next_page_token"]
    )
    return skew_join(with_previous_df, first_seen_df, ["ingest_date", "digest"]).select(
        *PAGE_COLUMNS,
        F.expr("page_no - coalesce(previous.page_no, 0) - 1").alias("missing_before"),
        is_distinct_from("page_token", "previous.next_page_token").alias(
            "chain_broken"
        ),
        F.nullif("original", "page_no").alias("repeat_of"),
        "replies",
        "bad_replies",
    )


def find_failed_pages(responses_df: DataFrame) -> DataFrame:
    """Return pages with no valid response, with the page token needed to retry and the outcome of the last attempt.

    Pages between 1 and a day's last page that have no response at all are listed with 0 attempts. Their token is known
    only if the immediately preceding page has a valid response.
    """
    last_attempt = F.max_by(
        F.struct("page_token", "http_status", "problem", "fetched_at"), "fetch_id"
    )
    next_token = F.max_by(
        "next_page_token", F.when(F.isnull("problem"), F.col("fetch_id"))
    ).alias("next_token")
    totals = (F.count("*").alias("attempts"), F.count("problem").alias("failures"))
    pages_df = materialize(
        decode_responses(responses_df)
        .groupBy(*PAGE_COLUMNS)
        .agg(*totals, last_attempt.alias("last"), next_token)
    )
    missing_pages_df = (
        with_previous(
            pages_df.filter("page_no > 0"), ["ingest_date"], "page_no", ["next_token"]
        )
        .withColumns(
            {
                "first": F.expr("nvl(previous.page_no, 0) + 1"),
                "last": F.col("page_no") - 1,
            }
        )
        .filter("first <= last")
        .withColumn(
            "run", F.explode(F.sequence("first", "last", F.lit(_PAGES_PER_BUCKET)))
        )
        .withColumn(
            "page_no",
            F.explode(
                F.sequence("run", F.least("last", F.col("run") + _PAGES_PER_BUCKET - 1))
            ),
        )
        .selectExpr(
            *PAGE_COLUMNS,
            "0L AS attempts",
            "if(page_no = first, previous.next_token, NULL) AS page_token",
        )
    )
    return union_all(
        [
            pages_df.filter("failures = attempts").select(
                *PAGE_COLUMNS, "attempts", "last.*"
            ),
            missing_pages_df,
        ]
    )
