"""Co-occurrence embeddings for study items: items with similar neighbors get vectors with high cosine similarity.

Each item starts with a random vector, which is iteratively replaced by the mean of the other items in its studies (Chen
et al., "Fast and accurate network embeddings via very sparse random projection", 2019). Vectors are summed per study
and the sums propagated back to the items, which avoids generating item pairs.

A vector is much larger than a study-item link, so whole studies are partitioned into blocks and aggregated locally.
Each step shuffles one vector in each direction per item and block, however many of the item's studies the block holds.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studymart.operators.joins import skew_join, anti_join_keys
from studymart.sources.executors import ship_library
from studymart.sources.scratch import materialize

DIMENSIONS = 48
SMOOTHING_STEPS = 5
# Maximum number of links that one study, or the studies sharing an anchor item, may add to a block.
MAX_GROUP_LINKS = 5_000

# The vectors for a block of this size take at most a few tens of megabytes.
_TARGET_LINKS_PER_BLOCK = 100_000
_MIN_BLOCKS = 64
# Partial aggregate per item: a study count, and the sum over those studies of the other members' mean vector.
_VECTOR_SUMS_SCHEMA = "item string, studies bigint, vector array<double>"


def embed_items(
    members: DataFrame, max_group_links: int = MAX_GROUP_LINKS
) -> DataFrame:
    """Compute a ``vector`` for each ``item`` that co-occurs with another, from distinct ``(study_key, item)`` rows.

    Rows with a null study key are dropped, and a null item counts as a member with a zero vector. Studies with more
    than ``max_group_links`` members are aggregated across tasks instead of within a block, with the same result.
    """
    ship_library(members.sparkSession)
    members = members.filter("study_key IS NOT NULL")
    study_sizes = members.groupBy("study_key").agg(F.count("*").alias("size"))
    large_studies = materialize(study_sizes.filter(f"size > {max_group_links}"))
    large_study_count = large_studies.count()
    small_study_members = anti_join_keys(
        members, large_studies.select("study_key"), key_count=large_study_count
    )
    studies = materialize(_partition_into_blocks(small_study_members, max_group_links))
    block_items = materialize(
        studies.select("block", F.explode("items").alias("item")).distinct()
    )
    large_study_members = (
        materialize(skew_join(members.dropna(), large_studies, "study_key"))
        if large_study_count
        else None
    )

    mean_vector = _build_vector_column("sum(get(vector, {})) / sum(studies)")
    vectors = None
    for _ in range(SMOOTHING_STEPS):
        block_vectors = _with_vectors(block_items, vectors)
        partial_sums = (
            studies.groupBy("block")
            .cogroup(block_vectors.groupBy("block"))
            .applyInArrow(_sum_block, _VECTOR_SUMS_SCHEMA)
        )
        if large_study_members is None:
            vectors = partial_sums.groupBy("item").agg(mean_vector)
        else:
            # Materialize the vectors, since the large-study aggregation reads them two more times.
            partial_sums = partial_sums.union(
                _sum_large_studies(_with_vectors(large_study_members, vectors))
            )
            vectors = materialize(partial_sums.groupBy("item").agg(mean_vector))
    return vectors


def _partition_into_blocks(members: DataFrame, max_group_links: int) -> DataFrame:
    """Return the ``block``, ``size`` and ``items`` of each study with more than one member.

    Studies are hash-partitioned by their most frequent item (the anchor), so related studies are co-located and share
    vectors. Items frequent enough to skew a block are skipped; a study with no eligible item uses its own key.
    """
    num_blocks = max(_MIN_BLOCKS, members.count() // _TARGET_LINKS_PER_BLOCK)
    item_counts = members.groupBy("item").agg(F.count("*").alias("studies"))
    anchor_item_expr = f"array_max(filter(members, member -> member.studies * size <= {max_group_links})).item"
    block_expr = f"pmod(xxhash64(coalesce({anchor_item_expr}, study_key)), {num_blocks}) AS block"
    return (
        skew_join(members, item_counts, "item", "left")
        .groupBy("study_key")
        .agg(
            F.count("*").alias("size"),
            F.expr(
                "collect_list(struct(studies, item)) FILTER (WHERE item IS NOT NULL) AS members"
            ),
        )
        .filter("size > 1")
        .selectExpr(block_expr, "size", "members.item AS items")
    )


def _with_vectors(df: DataFrame, vectors: DataFrame | None) -> DataFrame:
    """Add each item's ``vector``. In the first step, when ``vectors`` is None, initialize it from the item's hash."""
    if vectors is None:
        return df.select(
            "*", _build_vector_column("if(xxhash64(item, {}) < 0, -1D, 1D)")
        )
    # Items have one row per block or large study, so there are no hot keys. A plain join avoids reshuffling the vectors.
    return df.join(vectors, "item")


def _sum_block(studies: pa.Table, copies: pa.Table) -> pa.Table:
    """Compute partial sums over one block's studies. ``copies`` holds exactly one vector per item in the block."""
    items = studies["items"].combine_chunks()
    study_indices = pc.list_parent_indices(items).to_numpy()
    item_indices = pc.index_in(
        items.flatten(), value_set=copies["item"].combine_chunks()
    ).to_numpy()
    neighbor_counts = studies["size"].to_numpy()[study_indices] - 1
    vectors = pc.list_flatten(copies["vector"]).to_numpy().reshape(-1, DIMENSIONS)
    sums = np.empty_like(vectors)
    for dimension in range(DIMENSIONS):
        values = vectors[item_indices, dimension]
        sums[:, dimension] = np.bincount(
            item_indices,
            (np.bincount(study_indices, values)[study_indices] - values)
            / neighbor_counts,
        )
    sum_vectors = pa.ListArray.from_arrays(
        np.arange(0, sums.size + 1, DIMENSIONS, dtype=np.int32), sums.ravel()
    )
    return pa.table(
        {
            "item": copies["item"],
            "studies": np.bincount(item_indices),
            "vector": sum_vectors,
        }
    )


def _sum_large_studies(members: DataFrame) -> DataFrame:
    """Compute partial sums for studies too large for a block, from one row per member with ``size`` and ``vector``."""
    totals = materialize(
        members.groupBy("study_key").agg(_build_vector_column("sum(get(vector, {}))"))
    )
    return skew_join(
        members, totals.withColumnRenamed("vector", "total"), "study_key"
    ).selectExpr(
        "item",
        "1L AS studies",
        "zip_with(total, vector, (whole, own) -> (whole - own) / (size - 1)) AS vector",
    )


def _build_vector_column(component_template: str) -> Column:
    """Build the ``vector`` column from a SQL template in which ``{}`` is the dimension index."""
    return F.expr(
        f"array({', '.join(map(component_template.format, range(DIMENSIONS)))}) AS vector"
    )
