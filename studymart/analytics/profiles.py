"""Denormalized profiles with one row per study, so consumers do not have to join the star schema themselves."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studymart.functions.columns import is_present
from studymart.model.tables import (
    STUDIES,
    STUDY_CONDITIONS,
    STUDY_INTERVENTIONS,
    STUDY_SITES,
    STUDY_SPONSORS,
    Table,
)
from studymart.operators.joins import skew_join
from studymart.operators.rows import union_all

# Fact table -> (dimension column to collect, {output array column: SQL predicate selecting its links}).
_LIST_COLUMNS_BY_FACT = {
    STUDY_SPONSORS: (
        "sponsor_name",
        {"lead_sponsors": "is_lead", "collaborators": "is_collaborator"},
    ),
    STUDY_CONDITIONS: ("condition_name", {"conditions": "true"}),
    STUDY_INTERVENTIONS: ("intervention_name", {"interventions": "true"}),
    STUDY_SITES: ("country", {"countries": "true"}),
}


def build_study_profiles(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each study with sorted, distinct arrays of its known sponsors, conditions, interventions and countries.

    The four fact tables are unioned rather than joined to each other, which avoids join fan-out.
    """
    fact_dfs = []
    for link, (column, predicates) in _LIST_COLUMNS_BY_FACT.items():
        name_lookup = (
            tables[link.entity]
            .filter(is_present(column))
            .select(link.entity.key, column)
        )
        value_exprs = (
            f"if({predicate}, {column}, NULL) AS {name}"
            for name, predicate in predicates.items()
        )
        fact_dfs.append(
            skew_join(tables[link], name_lookup, link.entity.key).selectExpr(
                "study_key", *value_exprs
            )
        )
    unioned = union_all(fact_dfs)
    array_columns = unioned.columns[1:]
    study_arrays = unioned.groupBy("study_key").agg(
        *(F.collect_set(name).alias(name) for name in array_columns)
    )
    return (
        tables[STUDIES]
        .join(study_arrays, "study_key", "left")
        .selectExpr(
            "study_key",
            "nct_id",
            "brief_title",
            "overall_status",
            *(
                f"coalesce(sort_array({name}), array()) AS {name}"
                for name in array_columns
            ),
        )
    )
