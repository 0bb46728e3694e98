"""Definitions of the nine staging tables and the marts that they feed."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from studymart.model.documents import DOCUMENT_SCHEMA
from studymart.model.types import (
    DOUBLE,
    BOOLEAN,
    INT,
    TEXT,
    TIMESTAMP,
    struct_type,
    get_type_at_path,
)

# The last column of every staging table. Records when the row was loaded.
LOAD_TIMESTAMP = "etl_created_at"

# Maps each staged study column, in table order, to its source path in the document.
STUDY_PATHS = {
    "nct_id": "identificationModule.nctId",
    "brief_title": "identificationModule.briefTitle",
    "official_title": "identificationModule.officialTitle",
    "acronym": "identificationModule.acronym",
    "org_study_id": "identificationModule.orgStudyIdInfo.id",
    "brief_summary": "descriptionModule.briefSummary",
    "detailed_description": "descriptionModule.detailedDescription",
    "overall_status": "statusModule.overallStatus",
    "status_verified_date": "statusModule.statusVerifiedDate",
    "start_date": "statusModule.startDateStruct.date",
    "start_date_type": "statusModule.startDateStruct.type",
    "completion_date": "statusModule.completionDateStruct.date",
    "completion_date_type": "statusModule.completionDateStruct.type",
    "primary_completion_date": "statusModule.primaryCompletionDateStruct.date",
    "primary_completion_date_type": "statusModule.primaryCompletionDateStruct.type",
    "why_stopped": "statusModule.whyStopped",
    "has_expanded_access": "statusModule.expandedAccessInfo.hasExpandedAccess",
    "source_last_updated_date": "statusModule.lastUpdatePostDateStruct.date",
    "source_last_updated_date_type": "statusModule.lastUpdatePostDateStruct.type",
    "study_type": "designModule.studyType",
    "enrollment_count": "designModule.enrollmentInfo.count",
    "enrollment_type": "designModule.enrollmentInfo.type",
    "allocation": "designModule.designInfo.allocation",
    "intervention_model": "designModule.designInfo.interventionModel",
    "primary_purpose": "designModule.designInfo.primaryPurpose",
    "masking": "designModule.designInfo.maskingInfo.masking",
    "masking_description": "designModule.designInfo.maskingInfo.maskingDescription",
    "patient_registry": "designModule.patientRegistry",
    "target_duration": "designModule.targetDuration",
    "eligibility_criteria": "eligibilityModule.eligibilityCriteria",
    "healthy_volunteers": "eligibilityModule.healthyVolunteers",
    "sex": "eligibilityModule.sex",
    "minimum_age_years": "eligibilityModule.minimumAge",
    "maximum_age_years": "eligibilityModule.maximumAge",
    "has_dmc": "oversightModule.oversightHasDmc",
    "is_fda_regulated_drug": "oversightModule.isFdaRegulatedDrug",
    "is_fda_regulated_device": "oversightModule.isFdaRegulatedDevice",
}

# These are strings in the document, such as "18 Years", and integers in staging.
AGE_COLUMNS = ("minimum_age_years", "maximum_age_years")


@dataclass(frozen=True, eq=False)
class Table:
    """An append-only staging table with one row per key and load."""

    name: str
    mart: str
    schema: StructType

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def columns(self) -> list[str]:
        return list(self.schema.names)


@dataclass(frozen=True, eq=False)
class Entity(Table):
    """A staging table that feeds a dimension. Its surrogate key is the hash of the ``identity`` columns."""

    identity: tuple[str, ...]


@dataclass(frozen=True, eq=False)
class Link(Table):
    """A staging table that feeds a fact table linking studies to ``entity``."""

    entity: Entity

    @property
    def measure(self) -> str:
        """The snapshot column that counts a study's links of this type."""
        return f"num_{self.entity.name}"


def _schema_with_load_timestamp(**fields) -> StructType:
    return struct_type(**fields, **{LOAD_TIMESTAMP: TIMESTAMP})


_STUDY_FIELDS = {
    name: INT if name in AGE_COLUMNS else get_type_at_path(DOCUMENT_SCHEMA, path)
    for name, path in STUDY_PATHS.items()
}

STUDIES = Entity(
    "studies",
    "dim_studies",
    _schema_with_load_timestamp(study_key=TEXT, **_STUDY_FIELDS),
    identity=("nct_id",),
)
SPONSORS = Entity(
    "sponsors",
    "dim_sponsors",
    _schema_with_load_timestamp(
        sponsor_key=TEXT, sponsor_name=TEXT, sponsor_class=TEXT
    ),
    identity=("sponsor_name",),
)
CONDITIONS = Entity(
    "conditions",
    "dim_conditions",
    _schema_with_load_timestamp(condition_key=TEXT, condition_name=TEXT),
    identity=("condition_name",),
)
INTERVENTIONS = Entity(
    "interventions",
    "dim_interventions",
    _schema_with_load_timestamp(
        intervention_key=TEXT,
        intervention_type=TEXT,
        intervention_name=TEXT,
        intervention_description=TEXT,
    ),
    identity=("intervention_type", "intervention_name"),
)
SITES = Entity(
    "sites",
    "dim_sites",
    _schema_with_load_timestamp(
        site_key=TEXT,
        facility_name=TEXT,
        city=TEXT,
        state=TEXT,
        zip=TEXT,
        country=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
    ),
    identity=("facility_name", "city", "country"),
)

STUDY_SPONSORS = Link(
    "study_sponsors",
    "fact_study_sponsor",
    _schema_with_load_timestamp(
        study_sponsor_key=TEXT,
        study_key=TEXT,
        sponsor_key=TEXT,
        is_lead=BOOLEAN,
        is_collaborator=BOOLEAN,
    ),
    entity=SPONSORS,
)
STUDY_CONDITIONS = Link(
    "study_conditions",
    "fact_study_condition",
    _schema_with_load_timestamp(
        study_condition_key=TEXT, study_key=TEXT, condition_key=TEXT
    ),
    entity=CONDITIONS,
)
STUDY_INTERVENTIONS = Link(
    "study_interventions",
    "fact_study_intervention",
    _schema_with_load_timestamp(
        study_intervention_key=TEXT, study_key=TEXT, intervention_key=TEXT
    ),
    entity=INTERVENTIONS,
)
STUDY_SITES = Link(
    "study_sites",
    "fact_study_site",
    _schema_with_load_timestamp(study_site_key=TEXT, study_key=TEXT, site_key=TEXT),
    entity=SITES,
)

ENTITIES = (STUDIES, SPONSORS, CONDITIONS, INTERVENTIONS, SITES)
LINKS = (STUDY_SPONSORS, STUDY_CONDITIONS, STUDY_INTERVENTIONS, STUDY_SITES)

# In load order: entities come before the links that reference them.
STAGING_TABLES = (*ENTITIES, *LINKS)

SNAPSHOT_MART = "fact_study_snapshot"
