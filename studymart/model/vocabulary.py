"""Categorical values used by the registry."""

# Statuses of a study that is in progress.
ACTIVE_STATUSES = ("RECRUITING", "ACTIVE_NOT_RECRUITING", "ENROLLING_BY_INVITATION")

# Statuses of a study that was stopped early.
STOPPED_STATUSES = ("TERMINATED", "WITHDRAWN")

# Accepted values for each categorical column, used by the data quality checks.
STATUSES = (
    *ACTIVE_STATUSES,
    "COMPLETED",
    "SUSPENDED",
    *STOPPED_STATUSES,
    "NOT_YET_RECRUITING",
    "AVAILABLE",
    "NO_LONGER_AVAILABLE",
    "TEMPORARILY_NOT_AVAILABLE",
    "APPROVED_FOR_MARKETING",
    "WITHHELD",
    "UNKNOWN",
)
STUDY_TYPES = (
    "INTERVENTIONAL",
    "OBSERVATIONAL",
    "EXPANDED_ACCESS",
    "OBSERVATIONAL_PATIENT_REGISTRY",
)
ALLOCATIONS = ("RANDOMIZED", "NON_RANDOMIZED", "NA", "N/A")
INTERVENTION_MODELS = (
    "SINGLE_GROUP",
    "PARALLEL",
    "CROSSOVER",
    "FACTORIAL",
    "SEQUENTIAL",
)
SEXES = ("ALL", "FEMALE", "MALE")
SPONSOR_CLASSES = ("INDUSTRY", "NIH", "FED", "OTHER_GOV", "NETWORK", "OTHER", "INDIV")
ENROLLMENT_CATEGORIES = ("Small", "Medium", "Large", "Unknown")
AGE_GROUPS = ("Pediatric", "Adults", "Seniors", "All Ages")
