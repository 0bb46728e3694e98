"""Recommend sites to lead sponsors based on the sites used by other sponsors in the same cities.

The model is a random walk from a sponsor to the city of one of its study sites, and then to a site that other
sponsors use in that city. With some probability the walk teleports to the global area (all sites) instead of a city;
the fewer repeat cities a sponsor has, the higher that probability. A site's score is the probability of ending there.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studymart.analytics.sponsors import get_lead_sponsors
from studymart.functions.text import normalize_text
from studymart.operators.joins import skew_join
from studymart.operators.rows import top_per_key, union_all
from studymart.operators.sequences import with_rank
from studymart.sources.scratch import materialize

_GLOBAL_AREA = "''"

# Absolute discounting: one study site in a city may be noise, so this much of each city's count moves to the global area.
_DISCOUNT = 0.75

# Generate a large sponsor's ranks in chunks to bound the array size in any one row.
_RANKS_PER_ARRAY = 10_000


def suggest_sites(
    study_sponsors: DataFrame,
    study_sites: DataFrame,
    sites: DataFrame,
    count: int = 10,
    local_share: float = 0.5,
) -> DataFrame:
    """Return the top ``count`` known sites for each lead sponsor, excluding sites used by the studies it leads.

    Within an area (a city or the global area), the site ranking is the same for every sponsor. A sponsor's best unused
    sites are therefore within the area's top ``count + used``, where ``used`` is the number of sites it has used there.
    Scoring only those candidates gives the same result as scoring every sponsor-site pair.
    """
    if not 0 <= local_share < 1:
        raise ValueError("The local share must be at least 0 and below 1")
    city_key = F.concat(
        F.nullif(normalize_text("city"), F.lit("")),
        F.lit("/"),
        F.coalesce(normalize_text("country"), F.lit("")),
    )
    # A site without a city is treated as its own area.
    site_details = sites.select(
        "site_key",
        "facility_name",
        "city",
        "country",
        F.coalesce(city_key, "site_key").alias("town"),
    )
    lead_sponsors = get_lead_sponsors(study_sponsors)
    site_usage = materialize(
        skew_join(
            skew_join(study_sites, lead_sponsors, "study_key"), site_details, "site_key"
        )
        .groupBy("sponsor_key", "site_key", "town")
        .agg(F.count_distinct("study_key").alias("studies"))
    )
    usage_by_area = site_usage.withColumn(
        "area", F.expr(f"explode(array(town, {_GLOBAL_AREA}))")
    )
    ranked_sites = _rank_sites(usage_by_area)
    area_weights = _area_weights(usage_by_area, lead_sponsors, local_share)

    candidate_ranks = (
        area_weights.withColumn("last", F.col("used") + count)
        .withColumn("first", F.expr(f"explode(sequence(1, last, {_RANKS_PER_ARRAY}))"))
        .withColumn(
            "rank",
            F.expr(
                f"explode(sequence(first, least(first + {_RANKS_PER_ARRAY - 1}, last)))"
            ),
        )
    )
    # Global candidates lack the local score term. If that term matters, the site is also a candidate for its city.
    score_expr = f"local_weight * sqrt(sponsors) / appeal + world_weight * sponsors / {max(site_usage.count(), 1)} AS score"
    candidates = skew_join(candidate_ranks, ranked_sites, ["area", "rank"]).selectExpr(
        "sponsor_key", "site_key", "sponsors", score_expr
    )
    scored = (
        union_all(
            [
                candidates,
                site_usage.selectExpr("sponsor_key", "site_key", "true AS used"),
            ]
        )
        .groupBy("sponsor_key", "site_key")
        .agg(
            F.max("score").alias("score"),
            F.max("sponsors").alias("sponsors_using"),
            F.max("used").alias("used"),
        )
        .filter(F.isnull("used"))
    )
    top_sites = top_per_key(
        scored, ["sponsor_key"], [F.desc("score"), "site_key"], count
    )
    return skew_join(top_sites, site_details, "site_key").select(
        "sponsor_key",
        "place",
        "site_key",
        "facility_name",
        "city",
        "country",
        "score",
        "sponsors_using",
    )


def _rank_sites(usage_by_area: DataFrame) -> DataFrame:
    """Rank each area's sites by their number of ``sponsors``, and add the area's total site weight as ``appeal``.

    A site's weight within a city is the square root of its sponsor count, since the global term already captures popularity.
    """
    popularity = materialize(
        usage_by_area.groupBy("area", "site_key").agg(F.count("*").alias("sponsors"))
    )
    area_totals = popularity.groupBy("area").agg(
        F.sum(F.sqrt("sponsors")).alias("appeal")
    )
    bucketed = popularity.withColumns(
        {"fewer": -F.col("sponsors"), "key_range": F.substring("site_key", 1, 3)}
    )
    ranked = with_rank(bucketed, ["area"], ["fewer", "key_range"], "site_key")
    return skew_join(ranked, area_totals, "area").select(
        "area", "rank", "site_key", "sponsors", "appeal"
    )


def _area_weights(
    usage_by_area: DataFrame, lead_sponsors: DataFrame, local_share: float
) -> DataFrame:
    """Return the number of sites ``used`` and the local and global transition probabilities per sponsor and area."""
    global_area_rows = lead_sponsors.selectExpr(
        "sponsor_key", f"{_GLOBAL_AREA} AS area"
    )
    sponsor_areas = materialize(
        union_all([usage_by_area, global_area_rows])
        .groupBy("sponsor_key", "area")
        .agg(F.sum("studies").alias("studies"), F.count("site_key").alias("used"))
    )
    local_count_expr = (
        f"if(area = {_GLOBAL_AREA}, 0, {local_share}D * (studies - {_DISCOUNT}D))"
    )
    sponsor_totals = sponsor_areas.groupBy("sponsor_key").agg(
        F.expr("coalesce(max(studies), 1) AS total"),
        F.expr(f"sum({local_count_expr}) AS all_local"),
    )
    return skew_join(sponsor_areas, sponsor_totals, "sponsor_key").selectExpr(
        "sponsor_key",
        "area",
        "used",
        f"{local_count_expr} / total AS local_weight",
        "1 - all_local / total AS world_weight",
    )
