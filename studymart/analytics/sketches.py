"""Approximate aggregations. Each task emits fixed-size sketches, so shuffle size does not grow with the row count."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studymart.marts.measures import with_country
from studymart.model.tables import LOAD_TIMESTAMP

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# With this many counters, a frequent item's count error is below 0.05% of the total row count.
_MAX_TRACKED_SITES = 10_000


def build_reach_sketches(link_loads: DataFrame, sites: DataFrame) -> DataFrame:
    """Count staged study-site rows and build HyperLogLog sketches of studies and sites per country and load month."""
    return (
        with_country(link_loads, sites)
        .groupBy(
            "country",
            F.trunc(F.col(LOAD_TIMESTAMP).cast("date"), "month").alias("load_month"),
        )
        .agg(
            F.count("*").alias("link_rows"),
            F.hll_sketch_agg("study_key", _HLL_LG_CONFIG_K).alias("studies"),
            F.hll_sketch_agg("site_key", _HLL_LG_CONFIG_K).alias("sites"),
        )
    )


def merge_reach_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct counts per country and month, per country, per month and overall."""
    agg_exprs = (
        F.coalesce(F.sum("link_rows"), F.lit(0)).alias("link_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("studies")).alias("approx_studies"),
        F.hll_sketch_estimate(F.hll_union_agg("sites")).alias("approx_sites"),
    )
    grouped = sketches.groupingSets(
        [["country", "load_month"], ["country"], ["load_month"]],
        "country",
        "load_month",
    )
    return grouped.agg(*agg_exprs).unionByName(
        sketches.agg(*agg_exprs), allowMissingColumns=True
    )


def estimate_enrollment_quantiles(studies: DataFrame) -> DataFrame:
    """Estimate quantiles of positive enrollment per study type and purpose. Each is a value observed in the group."""
    quantiles = F.percentile_approx(
        "enrollment_count", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        studies.filter("enrollment_count > 0")
        .groupBy("study_type", "primary_purpose")
        .agg(
            F.count("*").alias("studies"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_frequent_sites(link_loads: DataFrame, min_share: float = 0.003) -> DataFrame:
    """Find sites estimated to account for at least ``min_share`` of a load's study-site rows."""
    # At most 1 / min_share sites can reach that share; double the limit to allow for estimation error.
    k = math.ceil(2 / min_share)
    top_sites = F.expr(
        f"approx_top_k(site_key, {k}, {max(_MAX_TRACKED_SITES, 10 * k)})"
    )
    return (
        link_loads.groupBy(LOAD_TIMESTAMP)
        .agg(F.count("*").alias("load_rows"), top_sites.alias("frequent"))
        .selectExpr(
            LOAD_TIMESTAMP, "load_rows", "inline(frequent) AS (site_key, approx_rows)"
        )
        .filter(F.col("approx_rows") >= F.col("load_rows") * min_share)
        .select(LOAD_TIMESTAMP, "site_key", "load_rows", "approx_rows")
    )
