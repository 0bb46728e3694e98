"""Entity resolution for site records that refer to the same facility.

A site key hashes the raw facility, city and country, so every spelling variant or missing field gives the same
hospital another key. Records are merged using two match rules:

* ``name``: the names match ignoring case, accents, punctuation and one typo, they contain the same digits (Unit 4 is
  not Unit 5), and the records share a location. Location alone is weak evidence, since many facilities are geocoded
  to their city's coordinates.
* ``place``: an unnamed record is merged into the named facility at its location if there is exactly one and no study
  lists both. A study that lists both indicates that they are distinct sites.

City names are not unique. If records with the same city and country span several states or are far apart, the city
name is ambiguous, and records must also match on state or approximate coordinates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studymart.functions.geo import has_valid_coordinates, cartesian_position
from studymart.functions.text import normalize_text_unaccented
from studymart.operators.components import with_component
from studymart.operators.joins import skew_join
from studymart.operators.similarity import build_fuzzy_match_edges
from studymart.sources.scratch import materialize

MIN_LENGTH_FOR_TYPOS = 8

# Regex for placeholders that sponsors use instead of a facility name. Applied to the normalized label.
GENERIC_LABELS = r"(?:research|investigational|investigative|study|trial|clinical)site$|^localinstitution$|^site$"

# Maximum distance between records in the same city.
TOWN_WIDTH_KM = 100

# Records share a location if they match on any of these keys, which tolerates any single missing or wrong field.
_LOCATION_BLOCKING_KEYS = (
    ("sole_town", "land"),
    ("town", "region", "land"),
    ("town", "degrees"),
    ("postcode", "land"),
    ("town", "postcode"),
    ("north", "east"),
)


def group_sites(
    sites: DataFrame,
    study_sites: DataFrame,
    generic_label_pattern: str = GENERIC_LABELS,
) -> DataFrame:
    """Map each site to its facility's canonical record, along with the rule that matched it.

    The canonical record is the named record used by the most studies. Its ``matched_by`` is null. A site is unnamed
    if its normalized label (lowercase, without spaces or punctuation) matches ``generic_label_pattern``.
    """
    links = materialize(study_sites.select("study_key", "site_key").distinct())
    normalized_sites = materialize(
        _normalize_for_matching(sites, generic_label_pattern)
    )
    labels_by_location = normalized_sites.selectExpr(
        "site_key", "label", "numbers", "explode(places) AS place"
    )
    edges = build_fuzzy_match_edges(
        labels_by_location,
        "site_key",
        "label",
        MIN_LENGTH_FOR_TYPOS,
        within=["place", "numbers"],
    )
    site_components = materialize(with_component(normalized_sites, "site_key", edges))

    with_location_matches = skew_join(
        site_components,
        _match_unnamed_components(site_components, links),
        "component",
        "left",
    )
    study_counts = links.groupBy("site_key").agg(F.count("*").alias("studies"))
    members = materialize(
        with_location_matches.withColumn(
            "facility", F.coalesce("named_component", "component")
        ).join(study_counts, "site_key", "left")
    )
    facilities = members.groupBy("facility").agg(
        F.expr(
            "min_by(struct(site_key, facility_name, city, country), struct(NOT named, -coalesce(studies, 0), site_key))"
        ).alias("best"),
        F.count("*").alias("facility_sites"),
    )
    return skew_join(members, facilities, "facility").selectExpr(
        "site_key",
        "best.site_key AS facility_key",
        "best.facility_name",
        "best.city",
        "best.country",
        "facility_sites",
        "if(named_component IS NOT NULL, 'place', if(site_key != best.site_key, 'name', NULL)) AS matched_by",
    )


def _normalize_for_matching(sites: DataFrame, generic_label_pattern: str) -> DataFrame:
    """Derive the normalized ``label``, its digits (``numbers``), blocking keys (``places``) and the ``named`` flag."""

    def normalize_or_null(column):
        return F.nullif(normalize_text_unaccented(column), F.lit(""))

    normalized_sites = sites.withColumns(
        {
            "label": normalize_or_null("facility_name"),
            "town": normalize_or_null("city"),
            "region": normalize_or_null("state"),
            "land": normalize_or_null("country"),
            # Strip the four-digit extension from ZIP+4 codes.
            "postcode": normalize_or_null(
                F.regexp_replace("zip", r"^(\d{5})-\d{4}$", "$1")
            ),
            "north": F.when(
                has_valid_coordinates(),
                F.expr("string(bigint(round(latitude * 1000)))"),
            ),
            "east": F.when(
                has_valid_coordinates(),
                F.expr("string(bigint(round(longitude * 1000)))"),
            ),
            "degrees": F.when(
                has_valid_coordinates(),
                F.expr("concat(int(round(latitude)), ' ', int(round(longitude)))"),
            ),
            "position": F.when(has_valid_coordinates(), cartesian_position()),
        }
    )
    squared_extent_sql = " + ".join(
        f"pow(max(position.{axis}) - min(position.{axis}), 2)" for axis in "xyz"
    )
    is_ambiguous_city = F.expr(
        f"min(region) != max(region) OR sqrt({squared_extent_sql}) > {TOWN_WIDTH_KM}"
    ).alias("recurs")
    normalized_sites = skew_join(
        normalized_sites,
        normalized_sites.groupBy("town", "land").agg(is_ambiguous_city),
        ["town", "land"],
        "left",
    )
    normalized_sites = normalized_sites.withColumn(
        "sole_town", F.expr("if(recurs, NULL, town)")
    )
    blocking_keys_sql = ", ".join(
        " || ".join(f"'/{name}:' || {name}" for name in key_cols)
        for key_cols in _LOCATION_BLOCKING_KEYS
    )
    records = normalized_sites.selectExpr(
        "site_key",
        "facility_name",
        "city",
        "country",
        "coalesce(nullif(label, town), '') AS label",
        f"array_compact(array({blocking_keys_sql})) AS places",
    ).withColumn("numbers", F.regexp_replace("label", r"\P{Nd}+", ""))
    return records.withColumn(
        "named", (F.col("label") != "") & ~F.col("label").rlike(generic_label_pattern)
    )


def _match_unnamed_components(
    site_components: DataFrame, links: DataFrame
) -> DataFrame:
    """Map each unnamed ``component`` to the only ``named_component`` at its location, unless a study lists both."""
    locations = site_components.selectExpr(
        "component", "named", "explode(places) AS place"
    )
    min_component = F.min("lowest").alias("lowest")
    max_component = F.max("highest").alias("highest")
    named_locations = locations.filter("named").selectExpr(
        "place", "component AS lowest", "component AS highest"
    )
    candidates = (
        skew_join(
            locations,
            named_locations.groupBy("place").agg(min_component, max_component),
            "place",
        )
        .groupBy("component")
        .agg(min_component, max_component)
        .filter("lowest = highest AND lowest != component")
        .selectExpr("component", "lowest AS named_component")
    )
    study_components = skew_join(
        links, site_components.select("site_key", "component"), "site_key"
    ).select("study_key", "component")
    conflicts = skew_join(study_components, candidates, "component").join(
        study_components.toDF("study_key", "named_component"),
        ["study_key", "named_component"],
        "left_semi",
    )
    return candidates.join(
        conflicts.select("component").distinct(), "component", "left_anti"
    )
