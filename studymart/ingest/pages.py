"""Decode API responses into study documents without shuffling response bodies or documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studymart.functions.columns import is_present
from studymart.functions.json import parse_json, strict_cast, to_intermediate_type
from studymart.model.documents import (
    DOCUMENT_SCHEMA,
    ID_PATH,
    PAGE_COLUMNS,
    PAGE_BODY_SCHEMA,
)
from studymart.model.types import TEXT
from studymart.operators.joins import semi_join_keys, anti_join_keys
from studymart.operators.rows import first_per_key
from studymart.sources.scratch import materialize

HTTP_OK = 200
RESPONSE_KEY = (*PAGE_COLUMNS, "fetch_id")

# Reasons a response is invalid.
HTTP_ERROR = "http_error"
BAD_BODY = "bad_body"

# Validation outcomes for a page element.
ACCEPTED = "accepted"
UNPARSABLE = "unparsable"
NOT_OBJECT = "not_object"
MISSING_ID = "missing_id"


def decode_responses(replies: DataFrame) -> DataFrame:
    """Parse each response body and add ``elements``, ``study_count``, ``next_page_token`` and ``problem``.

    A response is valid, with a null ``problem``, if it has status 200 and its body is a JSON object with a
    ``studies`` array.
    """
    is_http_ok = F.col("http_status") == HTTP_OK
    pages = parse_json(
        replies.withColumn("_text", F.when(is_http_ok, F.col("body"))),
        "_text",
        "page",
        PAGE_BODY_SCHEMA,
    )
    decoded_columns = {
        "elements": F.col("page.studies"),
        "next_page_token": _variant_to_string(F.col("page.nextPageToken")),
        "study_count": F.array_size("page.studies"),
        "problem": F.when(~is_http_ok, HTTP_ERROR).when(
            F.isnull("page.studies"), BAD_BODY
        ),
    }
    return pages.withColumns(decoded_columns).drop("_text", "page")


def get_latest_valid_responses(replies: DataFrame) -> DataFrame:
    """Return the latest valid decoded response for each page. Pages with no valid response are omitted."""
    # Filtering after the ranking keeps Spark from copying the JSON parsing into a pushed-down predicate.
    top_ranked = first_per_key(
        replies, PAGE_COLUMNS, [F.isnotnull("problem"), F.desc("fetch_id")]
    )
    return top_ranked.filter(F.isnull("problem"))


def find_superseded_responses(ledger: DataFrame) -> DataFrame:
    """Return the keys of valid responses superseded by a later valid response for the same page.

    ``ledger`` holds decoded responses without their bodies.
    """
    valid = ledger.filter(F.isnull("problem"))
    return valid.join(
        get_latest_valid_responses(valid), list(RESPONSE_KEY), "left_anti"
    ).select(*RESPONSE_KEY)


def drop_superseded_responses(replies: DataFrame) -> DataFrame:
    """Return the responses with status 200, excluding valid ones superseded by a later valid response.

    Only pages with multiple status 200 responses are decoded for this check.
    """
    ok_responses = replies.filter(F.col("http_status") == HTTP_OK)
    refetched = semi_join_keys(
        ok_responses,
        ok_responses.groupBy(*PAGE_COLUMNS).count().filter("count > 1").drop("count"),
    )
    ledger = materialize(decode_responses(refetched).select(*RESPONSE_KEY, "problem"))
    return anti_join_keys(ok_responses, find_superseded_responses(ledger))


def decode_documents(df: DataFrame, protocol_column: str) -> DataFrame:
    """Replace a column of protocol sections with the typed ``studies`` struct and a validation ``outcome``.

    The column holds variants or JSON strings. String sections are parsed again, since the source sometimes
    sends double-encoded JSON. Fields outside the schema are ignored, and values whose JSON type does not match
    the schema become null. Counts must be whole numbers, though ``120.0`` is accepted.
    """
    section = F.col(protocol_column).cast("variant")
    intermediate_type = to_intermediate_type(DOCUMENT_SCHEMA)
    outcome = (
        F.when(F.isnotnull("_text") & F.isnull("_decoded"), UNPARSABLE)
        .when(F.isnull("_document"), NOT_OBJECT)
        .when(~is_present(F.col(f"_document.{ID_PATH}").cast(TEXT)), MISSING_ID)
        .otherwise(ACCEPTED)
    )
    studies = F.struct(
        strict_cast(F.col("_document"), DOCUMENT_SCHEMA).alias("protocolSection")
    )
    return (
        parse_json(
            df.withColumn("_text", _variant_to_string(section)), "_text", "_decoded"
        )
        .withColumn(
            "_document", F.coalesce("_decoded", section).try_cast(intermediate_type)
        )
        .withColumns({"studies": studies, "outcome": outcome})
        .drop(protocol_column, "_text", "_decoded", "_document")
    )


def explode_page_elements(replies: DataFrame) -> DataFrame:
    """Explode decoded responses into one row per element, with its ``row_in_page``, document and outcome.

    A response with no elements yields one row with a null position, so the response can still be tracked.
    """
    elements = replies.select(
        "*", F.posexplode_outer("elements").alias("row_in_page", "element")
    )
    sections = elements.withColumn(
        "section", F.try_variant_get("element", "$.protocolSection", "variant")
    )
    return decode_documents(sections.drop("body", "elements", "element"), "section")


def validated_documents(replies: DataFrame) -> DataFrame:
    """Return the decoded elements of each page's latest valid response, with their validation outcomes."""
    return explode_page_elements(
        decode_responses(drop_superseded_responses(replies))
    ).filter(F.isnotnull("row_in_page"))


def _variant_to_string(value: Column) -> Column:
    return strict_cast(value.try_cast(to_intermediate_type(TEXT)), TEXT)
