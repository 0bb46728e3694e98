"""Group near-duplicate documents using an exact Jaccard similarity join on word shingles.

Identical shingle sets are deduplicated before the join. ``shingles`` builds the initial regions, and ``voronoi``
partitions them further and finds all matches. Matching pairs are never materialized as rows: the join returns only
counts and edges that span each group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studymart.llm.frames import look_up, unpack_columns, pack_columns
from studymart.llm.shingles import Shingler
from studymart.llm.voronoi import MAX_SETS_PER_TASK, MetricJoin
from studymart.operators.components import with_component
from studymart.operators.joins import skew_join
from studymart.operators.rows import first_per_key
from studymart.sources.scratch import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    task_sets: int = MAX_SETS_PER_TASK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every row of ``docs``.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set contains its distinct n-grams of
    ``shingle_words`` words, or its whole word sequence if that is shorter. Two documents match if their Jaccard
    similarity is at least ``min_percent`` percent. ``component_id`` is the minimum id in the connected component, and
    ``n_links`` counts the other rows that match directly. Shingles and sets are compared by 64-bit hash.

    A text that is null or has no words matches nothing. Each row is a separate document, so duplicate rows match each
    other. A null id is used as ``component_id`` only if the group has no non-null id. Other columns are ignored.
    """
    grouped = _assign_duplicate_groups(
        docs,
        Shingler(shingle_words, min_percent),
        MetricJoin(min_percent, True, task_sets),
    )
    return grouped.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "if(size = 0, doc_id, head.doc_id) AS component_id",
        "nvl(links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    task_sets: int = MAX_SETS_PER_TASK,
) -> DataFrame:
    """Keep one row with the minimum id from each ``find_near_duplicate_groups`` group, preserving all columns.

    Identical rows are also deduplicated, unless they have no words: those belong to no group and are all kept.
    """
    grouped = _assign_duplicate_groups(
        docs,
        Shingler(shingle_words, min_percent),
        MetricJoin(min_percent, False, task_sets),
    )
    row_counts = (
        grouped.filter("size > 0")
        .groupBy("row", F.expr("row = head.row").alias("stays"))
        .count()
    )
    duplicates = materialize(
        row_counts.filter("NOT stays OR count > 1").selectExpr(
            "row AS identity", "stays"
        )
    )
    packed = pack_columns(docs, identity=_row_hash())
    canonical_copies = look_up(
        packed, duplicates.filter("stays"), "identity", "left_semi"
    )
    unique_rows = look_up(packed, duplicates, "identity", "left_anti")
    return unpack_columns(
        unique_rows.unionByName(
            first_per_key(canonical_copies, ["identity"], [F.to_json("row")])
        )
    )


def _row_hash():
    return F.xxhash64("doc_id", "text")


def _assign_duplicate_groups(
    docs: DataFrame, shingler: Shingler, metric_join: MetricJoin
) -> DataFrame:
    """Return each row's ``doc_id``, ``row`` hash, set ``size``, ``links`` and its group's canonical row (``head``)."""
    texts = docs.select(F.col("doc_id").cast("long"), _row_hash().alias("row"), "text")
    doc_stats = materialize(shingler.describe(texts))
    min_id_row = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")
    ).alias("earliest")
    distinct_sets = materialize(
        doc_stats.filter("size > 0")
        .groupBy("key", "size")
        .agg(F.count("*").alias("weight"), min_id_row)
    )

    candidates = materialize(
        shingler.without_loners(distinct_sets, texts).select(
            "key", "weight", "earliest.row"
        )
    )
    shingled = shingler.describe(
        look_up(texts, candidates.select("row"), "row", "left_semi"), with_shingles=True
    )
    shingle_sets = materialize(
        first_per_key(shingled, ["key"], ["row"])
        .drop("doc_id", "row")
        .join(candidates.drop("row"), "key")
    )
    edges = materialize(
        metric_join.links(
            look_up(
                shingle_sets,
                materialize(shingler.regions(shingle_sets)),
                "key",
                "inner",
            )
        )
    )

    components = materialize(with_component(distinct_sets, "key", edges))
    canonical_rows = components.groupBy("component").agg(
        F.min("earliest").alias("head")
    )
    cross_set_links = edges.groupBy(F.col("source").alias("key")).agg(
        F.sum("links").alias("outside")
    )
    results = skew_join(
        components.join(cross_set_links, "key", "left"), canonical_rows, "component"
    )
    return skew_join(
        doc_stats,
        results.selectExpr("key", "head", "weight - 1 + nvl(outside, 0) AS links"),
        "key",
        "left",
    )
