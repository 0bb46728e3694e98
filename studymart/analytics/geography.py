"""Geographic reports on study sites. ``sites`` is the site dimension with coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studymart.functions.geo import has_valid_coordinates, cartesian_position
from studymart.functions.studies import has_status, is_active
from studymart.operators.joins import skew_join
from studymart.operators.rows import union_all
from studymart.operators.spatial import nearest_neighbours, with_cluster
from studymart.sources.scratch import materialize

_LOCATION_COLUMNS = ("country", "site_state", "city")
_GRID_CELL_COLUMNS = ("cell_lat", "cell_lon")


def rollup_sites_by_location(
    sites: DataFrame, study_sites: DataFrame, studies: DataFrame
) -> DataFrame:
    """Count sites and distinct known studies at the city, state, country and world levels."""
    locations = sites.select("site_key", *_LOCATION_COLUMNS)
    study_locations = skew_join(
        study_sites.select("study_key", "site_key"), locations, "site_key"
    )
    study_locations = skew_join(
        study_locations,
        studies.select("study_key", is_active().alias("active")),
        "study_key",
    )
    levels_expr = """stack(4,
        'city', country, site_state, city,
        'state', country, site_state, NULL,
        'country', country, NULL, NULL,
        'world', NULL, NULL, NULL
    ) AS (geo_level, country, site_state, city)"""
    # Rows with a null study_key represent sites, so one aggregation counts both sites and studies.
    return (
        union_all([study_locations, locations])
        .selectExpr(levels_expr, "study_key", "active")
        .groupBy("geo_level", *_LOCATION_COLUMNS, "study_key", "active")
        .count()
        .groupBy("geo_level", *_LOCATION_COLUMNS)
        .agg(
            F.expr("sum(if(study_key IS NULL, count, 0)) AS sites"),
            F.count("study_key").alias("studies"),
            F.count_if("active").alias("active_studies"),
        )
    )


def build_recruiting_grid(
    sites: DataFrame, study_sites: DataFrame, studies: DataFrame, threshold: int = 5
) -> DataFrame:
    """Count recruiting studies in each one-degree grid cell that has a site, and in its 3x3 neighbourhood.

    A cell is ``underserved`` if fewer than ``threshold`` studies recruit nearby. The grid wraps at the antimeridian.
    """
    site_cells = sites.filter(has_valid_coordinates()).selectExpr(
        "site_key",
        "int(floor(latitude)) AS cell_lat",
        "int(pmod(floor(longitude) + 180, 360) - 180) AS cell_lon",
    )
    recruiting_studies = studies.filter(has_status("RECRUITING")).select("study_key")
    recruiting_links = skew_join(
        study_sites, recruiting_studies, "study_key", "left_semi"
    )
    study_counts = (
        skew_join(recruiting_links, site_cells, "site_key")
        .selectExpr(
            "study_key", *_GRID_CELL_COLUMNS, "explode(sequence(0, 8)) AS neighbour"
        )
        .selectExpr(
            "study_key",
            "int(cell_lat + neighbour div 3 - 1) AS cell_lat",
            "pmod(cell_lon + neighbour % 3 - 1 + 180, 360) - 180 AS cell_lon",
            "neighbour = 4 AS inside",
        )
        .groupBy(*_GRID_CELL_COLUMNS, "study_key")
        .agg(F.max("inside").alias("inside"))
        .groupBy(*_GRID_CELL_COLUMNS)
        .agg(
            F.count_if("inside").alias("recruiting_studies"),
            F.count("*").alias("nearby_recruiting_studies"),
        )
    )
    cells = (
        site_cells.groupBy(*_GRID_CELL_COLUMNS)
        .agg(F.count("*").alias("sites"))
        .join(study_counts, list(_GRID_CELL_COLUMNS), "left")
        .fillna(0)
    )
    return cells.withColumn(
        "underserved", F.col("nearby_recruiting_studies") < threshold
    )


def find_nearest_active_sites(
    sites: DataFrame,
    study_sites: DataFrame,
    studies: DataFrame,
    k: int = 3,
    radius_km: float = 50.0,
) -> DataFrame:
    """For each site with valid coordinates, find the ``k`` nearest others with an active study within the radius."""
    active_links = skew_join(
        study_sites,
        studies.filter(is_active()).select("study_key"),
        "study_key",
        "left_semi",
    )
    active_sites = active_links.selectExpr("site_key", "true AS hosts").distinct()
    points = materialize(
        _get_site_positions(sites)
        .join(active_sites, "site_key", "left")
        .withColumnRenamed("site_key", "key")
    )
    neighbours = nearest_neighbours(points, points.filter("hosts"), k, radius_km)
    return neighbours.toDF("site_key", "place", "neighbour_key", "distance_km")


def find_site_hubs(
    sites: DataFrame, study_sites: DataFrame, radius_km: float = 10.0
) -> DataFrame:
    """Cluster sites with valid coordinates by single linkage within the radius. A hub's key is its minimum site key."""
    site_clusters = materialize(
        with_cluster(materialize(_get_site_positions(sites)), radius_km).select(
            "site_key", "cluster"
        )
    )
    study_counts = (
        skew_join(study_sites, site_clusters, "site_key")
        .groupBy("cluster")
        .agg(F.count_distinct("study_key").alias("hub_studies"))
    )
    hubs = site_clusters.groupBy("cluster").agg(
        F.min("site_key").alias("hub_key"), F.count("*").alias("hub_sites")
    )
    return (
        skew_join(site_clusters, hubs.join(study_counts, "cluster", "left"), "cluster")
        .drop("cluster")
        .fillna(0)
    )


def _get_site_positions(sites: DataFrame) -> DataFrame:
    return sites.filter(has_valid_coordinates()).select(
        "site_key", cartesian_position().alias("position")
    )
