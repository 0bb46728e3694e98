"""Reports on sponsor portfolios and collaborations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studymart.functions.studies import is_active, known_enrollment, is_stopped_early
from studymart.operators.baskets import count_cooccurring_items
from studymart.operators.components import with_component
from studymart.operators.joins import skew_join
from studymart.operators.page_rank import page_rank
from studymart.sources.scratch import materialize


def get_sponsor_roles(study_sponsors: DataFrame) -> DataFrame:
    """Return one row per study and sponsor, with each role flag set if any of their links has it set."""
    return study_sponsors.groupBy("study_key", "sponsor_key").agg(
        F.max("is_lead").alias("is_lead"),
        F.max("is_collaborator").alias("is_collaborator"),
    )


def get_lead_sponsors(study_sponsors: DataFrame) -> DataFrame:
    return (
        study_sponsors.filter("is_lead").select("study_key", "sponsor_key").distinct()
    )


def summarize_portfolios(
    sponsors: DataFrame,
    studies: DataFrame,
    study_sponsors: DataFrame,
    study_conditions: DataFrame,
    study_sites: DataFrame,
) -> DataFrame:
    """Count each sponsor's known studies by role, with outcomes, enrollment, conditions and sites of those it leads."""
    study_attributes = studies.select("study_key", "overall_status", "enrollment_count")
    roles = materialize(
        skew_join(get_sponsor_roles(study_sponsors), study_attributes, "study_key")
    )
    is_lead = F.col("is_lead")
    outcomes = roles.groupBy("sponsor_key").agg(
        F.count_if(is_lead).alias("led_studies"),
        F.count_if("is_collaborator").alias("collaborated_studies"),
        F.count_if(is_lead & is_active()).alias("active_studies"),
        F.count_if(is_lead & is_stopped_early()).alias("stopped_studies"),
        F.sum(F.when(is_lead, known_enrollment())).alias("total_enrollment"),
    )
    result = sponsors.select("sponsor_key", "sponsor_name", "sponsor_class").join(
        outcomes, "sponsor_key", "left"
    )
    led_studies = roles.filter(is_lead).selectExpr(
        "study_key AS basket", "sponsor_key AS subject"
    )
    for name, links, key in (
        ("conditions", study_conditions, "condition_key"),
        ("sites", study_sites, "site_key"),
    ):
        items = links.selectExpr("study_key AS basket", f"{key} AS item")
        result = result.join(
            count_cooccurring_items(led_studies, items).toDF("sponsor_key", name),
            "sponsor_key",
            "left",
        )
    return result.fillna(0)


def count_collaborations(study_sponsors: DataFrame) -> DataFrame:
    """Count ``studies`` per lead sponsor and collaborator pair, excluding self-pairs."""
    leads = get_lead_sponsors(study_sponsors).toDF("study_key", "lead_key")
    collaborators = study_sponsors.filter("is_collaborator").selectExpr(
        "study_key", "sponsor_key AS collaborator_key"
    )
    return (
        skew_join(collaborators.distinct(), leads, "study_key")
        .filter("lead_key != collaborator_key")
        .groupBy("lead_key", "collaborator_key")
        .agg(F.count("*").alias("studies"))
    )


def summarize_partnerships(study_sponsors: DataFrame) -> DataFrame:
    """Return each lead-collaborator pair with its share of the lead's studies and whether the reverse pair exists."""
    led_study_counts = (
        get_lead_sponsors(study_sponsors)
        .groupBy("sponsor_key")
        .count()
        .toDF("lead_key", "led")
    )
    pair_window = Window.partitionBy(
        F.least("lead_key", "collaborator_key"),
        F.greatest("lead_key", "collaborator_key"),
    )
    return skew_join(
        count_collaborations(study_sponsors), led_study_counts, "lead_key"
    ).select(
        "lead_key",
        "collaborator_key",
        "studies",
        F.expr("studies / led AS share_of_led"),
        (F.count("*").over(pair_window) > 1).alias("reciprocal"),
    )


def find_sponsor_networks(study_sponsors: DataFrame) -> DataFrame:
    """Find connected components of sponsors that share studies, each identified by its minimum sponsor key.

    Each study is represented by its sponsor with the lowest key, and its other sponsors get an edge to that sponsor.
    """
    links = study_sponsors.select("study_key", "sponsor_key").distinct()
    representatives = links.groupBy("study_key").agg(
        F.min("sponsor_key").alias("target")
    )
    edge_counts = materialize(
        skew_join(links, representatives, "study_key")
        .groupBy("sponsor_key", "target")
        .count()
    )
    nodes = edge_counts.groupBy("sponsor_key").agg(
        F.expr("sum(if(sponsor_key = target, count, 0)) AS represented")
    )
    edges = edge_counts.selectExpr("sponsor_key AS source", "target")
    sponsor_components = materialize(with_component(nodes, "sponsor_key", edges))
    networks = sponsor_components.groupBy("component").agg(
        F.min("sponsor_key").alias("network_key"),
        F.count("*").alias("network_sponsors"),
        F.sum("represented").alias("network_studies"),
    )
    return skew_join(sponsor_components, networks, "component").drop(
        "component", "represented"
    )


def compute_sponsor_pagerank(
    study_sponsors: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute PageRank over collaborator-to-lead edges, weighted by the number of shared studies."""
    memberships = get_sponsor_roles(study_sponsors).selectExpr(
        "study_key AS group",
        "sponsor_key AS node",
        "is_collaborator AS is_source",
        "is_lead AS is_target",
    )
    return page_rank(memberships, iterations).toDF("sponsor_key", "score")
