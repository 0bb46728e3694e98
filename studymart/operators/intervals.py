"""Sweep-line counting of overlapping intervals, without pairwise comparisons or exploding each interval."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sweep_intervals(intervals: DataFrame, key: str) -> DataFrame:
    """Count each key's ``starting``, ``ending`` and ``running`` intervals at every ``step`` where one starts or ends.

    An interval covers the integers from ``first`` to ``last``, inclusive. Endpoints are aggregated before the running
    sum, so a key's window has one row per step regardless of its number of intervals.
    """
    endpoints = intervals.selectExpr(
        key, "stack(2, first, 1, 0, last, 0, 1) AS (step, starting, ending)"
    )
    counts = endpoints.groupBy(key, "step").agg(
        F.sum("starting").alias("starting"), F.sum("ending").alias("ending")
    )
    open_count = F.expr("sum(starting - ending)").over(
        Window.partitionBy(key).orderBy("step")
    )
    return counts.withColumn("running", open_count + F.col("ending"))


def count_active_per_step(intervals: DataFrame, key: str) -> DataFrame:
    """Like :func:`sweep_intervals`, but return a row for every step covered by at least one of the key's intervals."""
    next_step = F.lead("step").over(Window.partitionBy(key).orderBy("step"))
    return (
        sweep_intervals(intervals, key)
        .withColumn("next_step", next_step)
        .withColumn(
            "covered",
            F.expr(
                "explode(sequence(step, if(running > ending, next_step - 1, step)))"
            ),
        )
        .selectExpr(
            key,
            "covered AS step",
            "if(covered = step, running, running - ending) AS running",
            "if(covered = step, starting, 0) AS starting",
            "if(covered = step, ending, 0) AS ending",
        )
    )


def find_peak_overlap(intervals: DataFrame, key: str) -> DataFrame:
    """Return each key's number of ``intervals``, maximum overlap (``peak``) and first ``step`` at that peak."""
    return (
        sweep_intervals(intervals, key)
        .groupBy(key)
        .agg(
            F.sum("starting").alias("intervals"),
            F.max("running").alias("peak"),
            F.expr("min_by(step, struct(-running, step)) AS step"),
        )
    )
