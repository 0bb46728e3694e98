"""Data model rules that span multiple columns: link cardinality, surrogate keys and conflicting mentions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studymart.marts.snapshots import count_links_per_study
from studymart.model.documents import POSITION_COLUMNS
from studymart.model.tables import (
    INTERVENTIONS,
    SITES,
    SPONSORS,
    STAGING_TABLES,
    LOAD_TIMESTAMP,
    STUDY_CONDITIONS,
    STUDY_INTERVENTIONS,
    STUDY_SPONSORS,
)
from studymart.operators.rows import union_all
from studymart.sources.inputs import Staging
from studymart.staging.mentions import (
    get_documents_with_id,
    extract_mentions,
    derive_surrogate_key,
)


def find_cardinality_violations(
    studies: DataFrame,
    study_sponsors: DataFrame,
    study_conditions: DataFrame,
    study_interventions: DataFrame,
) -> DataFrame:
    """Return studies that lack exactly one lead sponsor, any condition or, if interventional, any intervention."""
    facts = {
        STUDY_SPONSORS: study_sponsors.filter("is_lead"),
        STUDY_CONDITIONS: study_conditions,
        STUDY_INTERVENTIONS: study_interventions,
    }
    counts_df = (
        studies.select("study_key", "study_type")
        .join(count_links_per_study(facts), "study_key", "left")
        .fillna(0)
    )
    rules_expr = """stack(3,
        'exactly_one_lead', num_sponsors, num_sponsors != 1,
        'at_least_one_condition', num_conditions, num_conditions = 0,
        'interventional_has_intervention', num_interventions, study_type = 'INTERVENTIONAL' AND num_interventions = 0
    ) AS (rule_name, links_found, broken)"""
    return (
        counts_df.selectExpr("study_key", rules_expr)
        .filter("broken")
        .select("rule_name", "study_key", "links_found")
    )


def find_surrogate_key_mismatches(staging: Staging) -> DataFrame:
    """Return stored keys that differ from their recomputed hash, across all loads. Only mismatches are shuffled."""
    keys_df = union_all(
        staging.staged(table).select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("stored_key"),
            derive_surrogate_key(table).alias("expected_key"),
        )
        for table in STAGING_TABLES
    )
    mismatches_df = keys_df.filter("stored_key IS DISTINCT FROM expected_key")
    return mismatches_df.groupBy(keys_df.columns).agg(F.count("*").alias("n_rows"))


def find_conflicting_mentions(shards: DataFrame) -> DataFrame:
    """Return sponsor, intervention and site keys with conflicting mentions. A load keeps only the first mention.

    ``variants`` counts the distinct mentions of a key. ``identities`` counts only those that differ in the hashed
    columns, so a value above one indicates a key collision. The aggregation runs in stages to mitigate skew:
    a hot key's mentions stay distributed across tasks until they have been reduced.
    """
    documents = get_documents_with_id(shards)
    mention_dfs = []
    for name, entity in {
        "sponsor": SPONSORS,
        "intervention": INTERVENTIONS,
        "site": SITES,
    }.items():
        attributes = [
            column
            for column in entity.columns
            if column not in (entity.key, LOAD_TIMESTAMP, *entity.identity)
        ]
        mention_dfs.append(
            extract_mentions(documents, entity, require_lead=False).select(
                F.lit(name).alias("entity"),
                F.col(entity.key).alias("entity_key"),
                F.array(*entity.identity).alias("identity"),
                *attributes,
                *POSITION_COLUMNS,
                "list_position",
            )
        )
    deduplicated_df = (
        union_all(mention_dfs).distinct().drop(*POSITION_COLUMNS, "list_position")
    )
    return (
        deduplicated_df.groupBy(deduplicated_df.columns)
        .agg(F.count("*").alias("mentions"))
        .groupBy("entity", "entity_key", "identity")
        .agg(F.sum("mentions").alias("mentions"), F.count("*").alias("variants"))
        .groupBy("entity", "entity_key")
        .agg(
            F.sum("mentions").alias("mentions"),
            F.sum("variants").alias("variants"),
            F.count("*").alias("identities"),
        )
        .filter("variants > 1")
    )
