"""Cluster conditions into therapeutic areas by co-occurrence, without using their names.

Conditions that share studies, or are treated with the same interventions, get embeddings with high cosine similarity,
which are then clustered with k-means.
"""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studymart.learning.embedding import embed_items
from studymart.operators.joins import skew_join
from studymart.sources.scratch import materialize

# Roughly the number of top-level categories in a medical classification.
AREA_COUNT = 25

_VECTORS_PER_PARTITION = 250_000


def assign_therapeutic_areas(
    conditions: DataFrame,
    study_conditions: DataFrame,
    study_interventions: DataFrame,
    area_count: int = AREA_COUNT,
) -> DataFrame:
    """Assign each condition to an area, identified by the key and name of the area's most studied condition.

    Clustering produces ``area_count`` areas regardless of data volume. In addition, a condition that shares no study
    with any other condition or intervention has no embedding and becomes a singleton area.
    """
    study_items = materialize(
        study_conditions.selectExpr("study_key", "concat('c', condition_key) AS item")
        .union(
            study_interventions.selectExpr("study_key", "concat('i', intervention_key)")
        )
        .distinct()
    )
    study_counts = study_items.groupBy("item").agg(F.count("*").alias("studies"))
    condition_items = conditions.selectExpr(
        "concat('c', condition_key) AS item", "condition_key", "condition_name"
    )
    vectors = embed_items(study_items).filter(F.col("item").startswith("c"))
    has_embedding = F.isnotnull("vector")
    enriched = materialize(
        condition_items.join(study_counts, "item", "left")
        .fillna(0)
        .join(vectors, "item", "left")
    )

    embedded_count = enriched.filter(has_embedding).count()
    # K-means initialization depends on row position, so partition and sort by key to make it deterministic.
    num_partitions = 8 + embedded_count // _VECTORS_PER_PARTITION
    embedded = (
        enriched.filter(has_embedding)
        .repartition(num_partitions, "item")
        .sortWithinPartitions("item")
    )
    columns = ("condition_key", "condition_name", "studies")
    assignments = (
        _cluster_vectors(embedded, min(area_count, embedded_count))
        .selectExpr(*columns, "string(cluster) AS area")
        .union(enriched.filter(~has_embedding).select(*columns, "item"))
    )
    areas = assignments.groupBy("area").agg(
        F.expr(
            "min_by(struct(condition_key, condition_name), struct(-studies, condition_key)) AS leading"
        ),
        F.count("*").alias("area_conditions"),
    )
    return skew_join(assignments, areas, "area").selectExpr(
        *columns,
        "leading.condition_key AS area_key",
        "leading.condition_name AS area_name",
        "area_conditions",
    )


def _cluster_vectors(vectors: DataFrame, num_clusters: int) -> DataFrame:
    """Add a k-means ``cluster`` of the centred, normalized vectors. Centring removes the shared bias from smoothing."""
    if num_clusters < 2:
        return vectors.withColumn("cluster", F.lit(0))
    stages = [
        StandardScaler(
            inputCol="vector", outputCol="centred", withMean=True, withStd=False
        ),
        Normalizer(inputCol="centred", outputCol="features"),
        KMeans(k=num_clusters, seed=1, predictionCol="cluster"),
    ]
    vectors = vectors.withColumn("vector", array_to_vector(F.col("vector")))
    return Pipeline(stages=stages).fit(vectors).transform(vectors)
