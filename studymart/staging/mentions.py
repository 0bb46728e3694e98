"""Extract sponsor, condition, intervention and site mentions from documents, with one row per array element.

Each extractor explodes a single array without a shuffle, so its scan reads only that array and the study ID.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studymart.functions.columns import is_present
from studymart.functions.keys import surrogate_key
from studymart.model.documents import ID_PATH, POSITION_COLUMNS, PROTOCOL_PATH
from studymart.model.tables import (
    CONDITIONS,
    INTERVENTIONS,
    SITES,
    SPONSORS,
    LOAD_TIMESTAMP,
    STUDIES,
    STUDY_SPONSORS,
    Entity,
    Link,
)

LEAD = "lead"
COLLABORATOR = "collab"

# Sort order that determines which mention comes first within an ingest date.
MENTION_ORDER = ("page_no", "row_in_page", "list_position")


def sponsor_role() -> Column:
    return F.when(F.col("is_lead"), LEAD).otherwise(COLLABORATOR)


def derive_surrogate_key(table: Entity | Link) -> Column:
    """Return an expression that computes a staging row's surrogate key from its identifying columns."""
    if isinstance(table, Entity):
        return surrogate_key(*table.identity)
    role_columns = [sponsor_role()] if table is STUDY_SPONSORS else []
    return surrogate_key(STUDIES.key, table.entity.key, *role_columns)


def has_study_id() -> Column:
    """Return a predicate for documents with a study ID. Loads skip other documents and all their mentions."""
    return is_present(f"{PROTOCOL_PATH}.{ID_PATH}")


def get_documents_with_id(shards: DataFrame) -> DataFrame:
    """Return documents that have an ID, adding the study key and load timestamp (midnight on the ingest date)."""
    documents = shards.filter(has_study_id()).selectExpr(
        *POSITION_COLUMNS,
        f"cast(ingest_date AS timestamp_ntz) AS {LOAD_TIMESTAMP}",
        f"{PROTOCOL_PATH}.{ID_PATH} AS nct_id",
        f"{PROTOCOL_PATH} AS document",
    )
    return documents.withColumn(STUDIES.key, derive_surrogate_key(STUDIES))


def extract_sponsor_mentions(
    documents: DataFrame, require_lead: bool = True
) -> DataFrame:
    """Extract lead sponsors (at list position -1) and collaborators, dropping those without a name.

    By default, collaborators are kept only if the lead sponsor has a name. ``require_lead=False`` disables this filter.
    """
    module_path = "document.sponsorCollaboratorsModule"
    mentions_df = _explode_mentions(
        documents.withColumn(
            "has_named_lead", is_present(f"{module_path}.leadSponsor.name")
        ),
        SPONSORS,
        f"array_prepend(coalesce({module_path}.collaborators, array()), {module_path}.leadSponsor)",
        {"sponsor_name": "element.name", "sponsor_class": "element.class"},
    ).filter(is_present("sponsor_name"))
    position = F.col("list_position") - 1
    roles_df = mentions_df.withColumns(
        {
            "list_position": position,
            "is_lead": position < 0,
            "is_collaborator": position >= 0,
        }
    )
    return roles_df.filter("has_named_lead") if require_lead else roles_df


def condition_mentions(documents: DataFrame) -> DataFrame:
    mentions_df = _explode_mentions(
        documents,
        CONDITIONS,
        "document.conditionsModule.conditions",
        {"condition_name": "element"},
    )
    return mentions_df.filter(is_present("condition_name"))


def intervention_mentions(documents: DataFrame) -> DataFrame:
    """Extract interventions that have a name. The type may be null."""
    fields = {
        "intervention_type": "element.type",
        "intervention_name": "element.name",
        "intervention_description": "element.description",
    }
    mentions_df = _explode_mentions(
        documents,
        INTERVENTIONS,
        "document.armsInterventionsModule.interventions",
        fields,
    )
    return mentions_df.filter(is_present("intervention_name"))


def site_mentions(documents: DataFrame) -> DataFrame:
    """Extract locations that have a facility name or a city."""
    fields = {
        "facility_name": "element.facility",
        "city": "element.city",
        "state": "element.state",
        "zip": "element.zip",
        "country": "element.country",
        "latitude": "element.geoPoint.lat",
        "longitude": "element.geoPoint.lon",
    }
    mentions_df = _explode_mentions(
        documents, SITES, "document.contactsLocationsModule.locations", fields
    )
    return mentions_df.filter(is_present("facility_name") | is_present("city"))


def extract_mentions(
    documents: DataFrame, entity: Entity, require_lead: bool = True
) -> DataFrame:
    if entity is SPONSORS:
        return extract_sponsor_mentions(documents, require_lead)
    extractor = {
        CONDITIONS: condition_mentions,
        INTERVENTIONS: intervention_mentions,
        SITES: site_mentions,
    }[entity]
    return extractor(documents)


def build_mention_count_columns(require_lead: bool = True) -> dict[Entity, Column]:
    """Build a column per entity that counts a document's :func:`extract_mentions` rows without exploding arrays."""

    def count_matching(path: str, predicate: str) -> Column:
        return F.expr(
            f"coalesce(array_size(filter(document.{path}, element -> {predicate})), 0)"
        )

    has_lead = is_present("document.sponsorCollaboratorsModule.leadSponsor.name")
    collaborator_count = count_matching(
        "sponsorCollaboratorsModule.collaborators.name", "element != ''"
    )
    return {
        SPONSORS: F.when(has_lead, collaborator_count + 1).otherwise(
            0 if require_lead else collaborator_count
        ),
        CONDITIONS: count_matching("conditionsModule.conditions", "element != ''"),
        INTERVENTIONS: count_matching(
            "armsInterventionsModule.interventions.name", "element != ''"
        ),
        SITES: count_matching(
            "contactsLocationsModule.locations",
            "element.facility != '' OR element.city != ''",
        ),
    }


def _explode_mentions(
    documents: DataFrame, entity: Entity, array_expr: str, fields: Mapping[str, str]
) -> DataFrame:
    passthrough_columns = [name for name in documents.columns if name != "document"]
    return (
        documents.selectExpr(
            *passthrough_columns,
            f"posexplode({array_expr}) AS (list_position, element)",
        )
        .selectExpr(
            *passthrough_columns,
            "list_position",
            *(f"{path} AS {name}" for name, path in fields.items()),
        )
        .withColumn(entity.key, derive_surrogate_key(entity))
    )
