"""Raw layer schemas: paginated API responses, study documents and shard rows."""

from pyspark.sql.types import ArrayType, VariantType

from studymart.model.types import (
    DATE,
    DOUBLE,
    BOOLEAN,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    struct_type,
)

_PARTIAL_DATE = struct_type(date=TEXT, type=TEXT)
_ORGANIZATION = struct_type(**{"name": TEXT, "class": TEXT})
_INTERVENTION = struct_type(type=TEXT, name=TEXT, description=TEXT)
_LOCATION = struct_type(
    facility=TEXT,
    city=TEXT,
    state=TEXT,
    zip=TEXT,
    country=TEXT,
    geoPoint=struct_type(lat=DOUBLE, lon=DOUBLE),
)

# The protocol section fields that the warehouse stores, using the registry's field names.
DOCUMENT_SCHEMA = struct_type(
    identificationModule=struct_type(
        nctId=TEXT,
        briefTitle=TEXT,
        officialTitle=TEXT,
        acronym=TEXT,
        orgStudyIdInfo=struct_type(id=TEXT),
    ),
    descriptionModule=struct_type(briefSummary=TEXT, detailedDescription=TEXT),
    statusModule=struct_type(
        overallStatus=TEXT,
        statusVerifiedDate=TEXT,
        whyStopped=TEXT,
        startDateStruct=_PARTIAL_DATE,
        completionDateStruct=_PARTIAL_DATE,
        primaryCompletionDateStruct=_PARTIAL_DATE,
        lastUpdatePostDateStruct=_PARTIAL_DATE,
        expandedAccessInfo=struct_type(hasExpandedAccess=BOOLEAN),
    ),
    designModule=struct_type(
        studyType=TEXT,
        patientRegistry=BOOLEAN,
        targetDuration=TEXT,
        enrollmentInfo=struct_type(count=LONG, type=TEXT),
        designInfo=struct_type(
            allocation=TEXT,
            interventionModel=TEXT,
            primaryPurpose=TEXT,
            maskingInfo=struct_type(masking=TEXT, maskingDescription=TEXT),
        ),
    ),
    eligibilityModule=struct_type(
        eligibilityCriteria=TEXT,
        healthyVolunteers=BOOLEAN,
        sex=TEXT,
        minimumAge=TEXT,
        maximumAge=TEXT,
    ),
    oversightModule=struct_type(
        oversightHasDmc=BOOLEAN,
        isFdaRegulatedDrug=BOOLEAN,
        isFdaRegulatedDevice=BOOLEAN,
    ),
    sponsorCollaboratorsModule=struct_type(
        leadSponsor=_ORGANIZATION, collaborators=ArrayType(_ORGANIZATION)
    ),
    conditionsModule=struct_type(conditions=ArrayType(TEXT)),
    armsInterventionsModule=struct_type(interventions=ArrayType(_INTERVENTION)),
    contactsLocationsModule=struct_type(locations=ArrayType(_LOCATION)),
)

# One response from the paginated API. A later response for the same page has a higher fetch_id.
API_RESPONSE_SCHEMA = struct_type(
    fetch_id=LONG,
    ingest_date=DATE,
    page_no=LONG,
    fetched_at=TIMESTAMP,
    http_status=INT,
    page_token=TEXT,
    body=TEXT,
)

# A response body. Elements are cast individually later, so a malformed one does not affect the others.
PAGE_BODY_SCHEMA = struct_type(
    studies=ArrayType(VariantType()), nextPageToken=VariantType()
)

# One element of a landed page.
SHARD_SCHEMA = struct_type(
    ingest_date=DATE,
    page_no=LONG,
    row_in_page=INT,
    studies=struct_type(protocolSection=DOCUMENT_SCHEMA),
    next_page_token=TEXT,
)

# Paths to the document within a shard row, and to the registry ID within a document.
PROTOCOL_PATH = "studies.protocolSection"
ID_PATH = "identificationModule.nctId"

PAGE_COLUMNS = ("ingest_date", "page_no")
POSITION_COLUMNS = (*PAGE_COLUMNS, "row_in_page")
