"""Connected components using joins and aggregations over an edge table with ``source`` and ``target`` columns.

Adjacency lists are never collected, so the algorithm tolerates heavy skew, such as a node with a third of all edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studymart.operators.joins import skew_join
from studymart.sources.scratch import materialize


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column holding the representative node of each row's connected component.

    Each iteration rehashes the nodes and merges each into the node with the lowest hash within two hops (Łącki,
    Mirrokni and Włodarczyk, "Connected components at scale via local contractions", 2018). A star or clique contracts
    in one iteration. Any graph shrinks by a constant factor on average, so even long paths take logarithmic time.
    """
    merge_mappings = []
    edges = materialize(_to_undirected_edges(edges))
    while not edges.isEmpty():
        merge_targets = materialize(
            _choose_merge_targets(edges, seed=len(merge_mappings))
        )
        merge_mappings.append(merge_targets)
        for endpoint in ("source", "target"):
            edges = (
                skew_join(edges, merge_targets.toDF(endpoint, "leader"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        edges = materialize(_to_undirected_edges(edges))

    return _apply_merges(df.withColumn("component", F.col(node_col)), merge_mappings)


def _apply_merges(df: DataFrame, merge_mappings: list[DataFrame]) -> DataFrame:
    """Resolve each ``component`` through all merge mappings. The later, smaller mappings are composed first."""
    if not merge_mappings:
        return df
    final_mapping = _apply_merges(merge_mappings[0], merge_mappings[1:]).toDF(
        "component", "_final"
    )
    joined = skew_join(df, final_mapping, "component", "left")
    return joined.withColumn("component", F.coalesce("_final", "component")).select(
        df.columns
    )


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    ordered_edges = edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    return ordered_edges.filter("source != target").distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` that has an edge to the ``component`` that it merges into."""

    def build_priority_sql(node_col: str) -> str:
        return f"struct(xxhash64({seed}, {node_col}) AS draw, {node_col} AS holder)"

    neighbours = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, neighbour)"
    )
    min_priorities = neighbours.groupBy("neighbour").agg(
        F.expr(
            f"min(least({build_priority_sql('node')}, {build_priority_sql('neighbour')})) AS lot"
        )
    )
    return (
        skew_join(neighbours, min_priorities, "neighbour")
        .groupBy("node")
        .agg(F.expr("min(lot).holder AS component"))
    )
