"""Detection of similar studies, such as competing trials, follow-ups or duplicate registrations."""

from fractions import Fraction

from pyspark.sql import DataFrame

from studymart.operators.similarity import find_similar_sets

# Studies with fewer conditions and interventions than this tend to match by chance.
MIN_SUBJECT_SIZE = 4


def find_similar_study_pairs(
    study_conditions: DataFrame,
    study_interventions: DataFrame,
    threshold: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Return study pairs whose conditions and interventions have a Jaccard similarity of at least ``threshold``."""
    members = study_conditions.selectExpr(
        "study_key AS id", "concat('c', condition_key) AS member"
    ).union(
        study_interventions.selectExpr("study_key", "concat('i', intervention_key)")
    )
    pairs = find_similar_sets(members.distinct(), threshold, MIN_SUBJECT_SIZE)
    return pairs.toDF("study_a", "study_b", "shared", "similarity")
