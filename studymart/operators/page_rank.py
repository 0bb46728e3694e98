"""PageRank on a graph defined by groups, where each source in a group has an edge to every other target in it.

Scores propagate through a transition table, in which each row passes a ``share`` of a ``source`` score to a ``target``.
Two kinds of virtual node keep that table about the same size as the input:

* The pool node holds the score that is distributed uniformly (teleportation and dangling nodes). Its next value is a
  weighted sum of the current scores, so an iteration is just a join and a sum, with no global total to collect.
* A group with many targets acts as a hub between its sources and targets, which avoids their Cartesian product.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studymart.operators.joins import skew_join
from studymart.operators.rows import union_all
from studymart.sources.scratch import materialize

_POOL_NODE = "'pool'"
_ITERATIONS_PER_CHECKPOINT = 7


def page_rank(
    members: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    max_direct_targets: int = 16,
) -> DataFrame:
    """Return the ``score`` of each ``node`` after a fixed number of iterations, starting from uniform scores.

    ``members`` has one row per ``group`` and ``node``, both strings, with the flags ``is_source`` and ``is_target``. An
    edge's weight is the number of groups that produce it. Dangling nodes distribute their score uniformly.
    """
    # Prefix the IDs to prevent collisions between nodes, groups and the pool.
    members = members.withColumns(
        {"node": F.expr("concat('n', node)"), "group": F.expr("concat('g', group)")}
    )
    target_counts = members.groupBy("group").agg(
        F.count_if("is_target").alias("targets")
    )
    members = materialize(
        skew_join(members, target_counts, "group").withColumn(
            "wide", F.col("targets") > max_direct_targets
        )
    )
    out_weight = F.expr("sum(if(is_source, targets - int(is_target), 0)) AS out_weight")
    nodes = materialize(members.groupBy("node").agg(out_weight))

    from_pool = nodes.selectExpr(
        f"{_POOL_NODE} AS source",
        "node AS target",
        f"1D / {max(nodes.count(), 1)} AS share",
    )
    stages = [
        materialize(
            _with_pool_transitions(
                _build_node_transitions(members, nodes, damping).union(from_pool),
                nodes,
                damping,
            )
        )
    ]
    hub_targets = members.filter("wide AND is_target")
    from_hubs = hub_targets.selectExpr(
        "group AS source", "node AS target", "1 / targets AS share"
    )
    if not from_hubs.isEmpty():
        self_loops = (
            from_pool.selectExpr("explode(array(source, target)) AS at")
            .distinct()
            .selectExpr("at", "at", "1D")
        )
        stages.append(
            materialize(
                _with_pool_transitions(from_hubs, nodes, damping).union(self_loops)
            )
        )

    scores = (
        stages[0]
        .filter(f"source = {_POOL_NODE}")
        .selectExpr("target", "share AS score")
    )
    for iteration in range(1, iterations + 1):
        for transitions in stages:
            contributions = skew_join(
                transitions, scores.toDF("source", "score"), "source"
            )
            scores = contributions.groupBy("target").agg(
                F.expr("sum(share * score) AS score")
            )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
            scores = materialize(scores)
    return scores.filter(f"target != {_POOL_NODE}").selectExpr(
        "substring(target, 2) AS node", "score"
    )


def _build_node_transitions(
    members: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    sources = skew_join(
        members.filter("is_source"), nodes.filter("out_weight > 0"), "node"
    ).selectExpr(
        "node AS source",
        "group",
        "wide",
        "targets",
        "is_target",
        f"{damping}D / out_weight AS share",
    )
    targets = members.filter("is_target AND NOT wide").selectExpr(
        "group", "node AS target"
    )
    direct = (
        skew_join(sources, targets, "group")
        .filter("source != target")
        .select("source", "target", "share")
    )
    to_hubs = sources.filter("wide").selectExpr(
        "source", "group AS target", "share * targets AS share"
    )
    # A hub also sends score back to a source that is one of its targets. Cancel that with a negative self-loop.
    self_loop_corrections = sources.filter("wide AND is_target").selectExpr(
        "source", "source AS target", "-share AS share"
    )
    return union_all([direct, to_hubs, self_loop_corrections])


def _with_pool_transitions(
    transitions: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """For each transition, add one to the pool for the fraction that its target will next distribute uniformly."""
    pool_fractions = nodes.selectExpr(
        "node AS target", f"if(out_weight = 0, 1D, 1D - {damping}D) AS pooled"
    )
    return (
        skew_join(transitions, pool_fractions, "target", "left")
        .selectExpr(
            "source",
            f"stack(2, target, share, {_POOL_NODE}, share * coalesce(pooled, 0)) AS (target, share)",
        )
        .groupBy("source", "target")
        .agg(F.sum("share").alias("share"))
    )
