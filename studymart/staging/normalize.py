"""Normalize study documents into staging tables.

Within a load, a study or entity takes its attributes from its first occurrence, while links are extracted from
every copy of a study. Each table requires one scan of the fields it needs and one shuffle, with map-side
deduplication within each input partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studymart.functions.ages import age_group, parse_age_years
from studymart.model.documents import POSITION_COLUMNS
from studymart.model.tables import (
    AGE_COLUMNS,
    LINKS,
    LOAD_TIMESTAMP,
    STUDIES,
    STUDY_PATHS,
    Entity,
    Link,
)
from studymart.operators.rows import first_per_key
from studymart.staging.mentions import (
    MENTION_ORDER,
    get_documents_with_id,
    build_mention_count_columns,
    extract_mentions,
    derive_surrogate_key,
)


def normalize(
    shards: DataFrame, table: Entity | Link, require_lead: bool = True
) -> DataFrame:
    """Return the rows of one staging table for every load in ``shards``."""
    return normalize_with_positions(
        get_documents_with_id(shards), table, require_lead
    ).select(table.columns)


def normalize_with_positions(
    documents: DataFrame, table: Entity | Link, require_lead: bool = True
) -> DataFrame:
    """Like :func:`normalize`, but keep each entity row's source position so that partial loads can be merged."""
    if table is STUDIES:
        return deduplicate(_extract_study_rows(documents), table)
    if isinstance(table, Entity):
        return deduplicate(
            extract_mentions(documents, table, require_lead).select(
                *table.columns, *MENTION_ORDER
            ),
            table,
        )
    # The surrogate key is derived from the other columns, so hash it after the shuffle, once per distinct link.
    links = deduplicate(
        extract_mentions(documents, table.entity, require_lead).select(
            table.columns[1:]
        ),
        table,
    )
    return links.select(derive_surrogate_key(table).alias(table.key), "*")


def deduplicate(df: DataFrame, table: Entity | Link) -> DataFrame:
    """Return one row per load and key."""
    return (
        df.distinct()
        if isinstance(table, Link)
        else first_per_key(df, [table.key, LOAD_TIMESTAMP], MENTION_ORDER)
    )


def count_candidate_rows(documents: DataFrame, require_lead: bool = True) -> DataFrame:
    """Count rows before deduplication (``rows_in``) per load and ``table_name``, in a single scan."""
    mention_counts = build_mention_count_columns(require_lead)
    sum_exprs = (
        F.sum(mention_counts[link.entity]).alias(table.name)
        for link in LINKS
        for table in (link.entity, link)
    )
    counts = documents.groupBy(LOAD_TIMESTAMP).agg(
        F.count("*").alias(STUDIES.name), *sum_exprs
    )
    return counts.unpivot(LOAD_TIMESTAMP, None, "table_name", "rows_in")


def extract_age_limits(shards: DataFrame) -> DataFrame:
    """Return each load's studies with age limits converted to years, plus unit-aware and unitless age groups."""
    raw_studies = get_documents_with_id(shards).select(
        *POSITION_COLUMNS,
        "nct_id",
        "document.eligibilityModule.minimumAge",
        "document.eligibilityModule.maximumAge",
    )
    studies = first_per_key(
        raw_studies, ["ingest_date", "nct_id"], ["page_no", "row_in_page"]
    ).withColumns(
        {
            "min_years": parse_age_years("minimumAge", unit_aware=True),
            "max_years": parse_age_years("maximumAge", unit_aware=True),
        }
    )
    return studies.select(
        "ingest_date",
        "nct_id",
        "min_years",
        "max_years",
        age_group("min_years", "max_years").alias("age_group"),
        age_group(parse_age_years("minimumAge"), parse_age_years("maximumAge")).alias(
            "unitless_age_group"
        ),
    )


def _extract_study_rows(documents: DataFrame) -> DataFrame:
    field_exprs = (f"document.{path} AS {name}" for name, path in STUDY_PATHS.items())
    raw_studies = documents.selectExpr(
        STUDIES.key,
        *field_exprs,
        LOAD_TIMESTAMP,
        "page_no",
        "row_in_page",
        "0 AS list_position",
    )
    return raw_studies.withColumns(
        {name: parse_age_years(name) for name in AGE_COLUMNS}
    )
