WITH days AS (
    SELECT ingest_date, lead(ingest_date) OVER (ORDER BY ingest_date) AS next_date
    FROM (SELECT DISTINCT ingest_date FROM raw_studies)
), compared AS (
    SELECT ingest_date, nct_id, a, b
    FROM (SELECT next_date AS ingest_date, nct_id, doc AS a FROM first_copies JOIN days USING (ingest_date))
    FULL JOIN (SELECT ingest_date, nct_id, doc AS b FROM first_copies) USING (ingest_date, nct_id)
)
SELECT ingest_date, nct_id,
       CASE WHEN a IS NULL THEN 'added' WHEN b IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       CASE WHEN change_type = 'changed' THEN concat_ws(',',
           if(a.armsInterventionsModule IS DISTINCT FROM b.armsInterventionsModule, 'armsInterventionsModule', NULL),
           if(a.conditionsModule IS DISTINCT FROM b.conditionsModule, 'conditionsModule', NULL),
           if(a.contactsLocationsModule IS DISTINCT FROM b.contactsLocationsModule, 'contactsLocationsModule', NULL),
           if(a.descriptionModule IS DISTINCT FROM b.descriptionModule, 'descriptionModule', NULL),
           if(a.designModule IS DISTINCT FROM b.designModule, 'designModule', NULL),
           if(a.eligibilityModule IS DISTINCT FROM b.eligibilityModule, 'eligibilityModule', NULL),
           if(a.identificationModule IS DISTINCT FROM b.identificationModule, 'identificationModule', NULL),
           if(a.oversightModule IS DISTINCT FROM b.oversightModule, 'oversightModule', NULL),
           if(a.sponsorCollaboratorsModule IS DISTINCT FROM b.sponsorCollaboratorsModule,
              'sponsorCollaboratorsModule', NULL),
           if(a.statusModule IS DISTINCT FROM b.statusModule, 'statusModule', NULL)) END AS changed_modules,
       coalesce(b.statusModule.lastUpdatePostDateStruct.date < a.statusModule.lastUpdatePostDateStruct.date, false)
           AS went_back
FROM compared
WHERE a IS DISTINCT FROM b AND ingest_date IN (SELECT next_date FROM days)
