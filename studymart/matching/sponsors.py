"""Entity resolution for sponsors whose names differ only in case, spacing, punctuation or a typo."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studymart.functions.text import normalize_text
from studymart.operators.components import with_component
from studymart.operators.joins import skew_join
from studymart.operators.similarity import build_fuzzy_match_edges
from studymart.sources.scratch import materialize

# In shorter names, such as acronyms, a one-character difference is more likely another organization than a typo.
MIN_LENGTH_FOR_TYPOS = 12


def group_sponsors(sponsors: DataFrame) -> DataFrame:
    """Group sponsors by transitive name matches. Each group takes the key and name of its lowest-keyed sponsor."""
    normalized_names = materialize(
        sponsors.select(
            "sponsor_key",
            "sponsor_name",
            normalize_text("sponsor_name").alias("folded"),
        )
    )
    edges = build_fuzzy_match_edges(
        normalized_names.filter("folded != ''"),
        "sponsor_key",
        "folded",
        MIN_LENGTH_FOR_TYPOS,
    )
    members = with_component(normalized_names, "sponsor_key", edges)
    groups = members.groupBy("component").agg(
        F.min("sponsor_key").alias("group_key"),
        F.min_by("sponsor_name", "sponsor_key").alias("group_name"),
        F.count("*").alias("group_size"),
    )
    return skew_join(
        members.select("sponsor_key", "component"), groups, "component"
    ).drop("component")
