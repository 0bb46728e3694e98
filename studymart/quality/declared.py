"""Data quality check definitions for the star schema."""

from studymart.model import vocabulary
from studymart.model.tables import (
    LINKS,
    STAGING_TABLES,
    LOAD_TIMESTAMP,
    STUDIES,
    STUDY_SPONSORS,
)
from studymart.quality.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
    UniqueCombination,
)

NATURAL_KEYS = (
    Unique("dim_studies", "nct_id"),
    Unique("dim_sponsors", "sponsor_name"),
    Unique("dim_conditions", "condition_name"),
)

# Fields that are optional in the registry but required by the warehouse.
REQUIRED_VALUES = (
    NotNull("dim_studies", "brief_title"),
    NotNull("dim_studies", "overall_status"),
    NotNull("dim_sponsors", "sponsor_class"),
    NotNull("dim_interventions", "intervention_type"),
)

REGISTRY_CATEGORIES = (
    AcceptedValues("dim_studies", "overall_status", vocabulary.STATUSES),
    AcceptedValues("dim_studies", "study_type", vocabulary.STUDY_TYPES),
    AcceptedValues("dim_studies", "allocation", vocabulary.ALLOCATIONS),
    AcceptedValues("dim_studies", "intervention_model", vocabulary.INTERVENTION_MODELS),
    AcceptedValues("dim_studies", "sex", vocabulary.SEXES),
    AcceptedValues("dim_sponsors", "sponsor_class", vocabulary.SPONSOR_CLASSES),
)

DERIVED_CATEGORIES = (
    AcceptedValues("dim_studies", "is_active", (True, False)),
    AcceptedValues(
        "dim_studies", "enrollment_category", vocabulary.ENROLLMENT_CATEGORIES
    ),
    AcceptedValues("dim_studies", "age_group", vocabulary.AGE_GROUPS),
    AcceptedValues("fact_study_sponsor", "is_lead", (True, False)),
    AcceptedValues("fact_study_sponsor", "is_collaborator", (True, False)),
)

PRIMARY_KEYS = tuple(Unique(table.mart, table.key) for table in STAGING_TABLES)

FOREIGN_KEYS = tuple(
    Relationship(link.mart, parent.key, parent.mart)
    for link in LINKS
    for parent in (STUDIES, link.entity)
)

# Sponsors are excluded because a sponsor may be linked to a study twice, once in each role.
UNIQUE_PAIRS = tuple(
    UniqueCombination(link.mart, f"{STUDIES.key},{link.entity.key}")
    for link in LINKS
    if link is not STUDY_SPONSORS
)

_NON_NULLABLE_COLUMN_CHECKS = (
    *PRIMARY_KEYS,
    *NATURAL_KEYS,
    *FOREIGN_KEYS,
    *DERIVED_CATEGORIES,
)

MART_CHECKS: tuple[Check, ...] = (
    *_NON_NULLABLE_COLUMN_CHECKS,
    *(NotNull(check.model, check.column) for check in _NON_NULLABLE_COLUMN_CHECKS),
    *(NotNull(table.mart, LOAD_TIMESTAMP) for table in STAGING_TABLES),
    NotNull("dim_interventions", "intervention_name"),
    *REQUIRED_VALUES,
    *REGISTRY_CATEGORIES,
    *UNIQUE_PAIRS,
)
