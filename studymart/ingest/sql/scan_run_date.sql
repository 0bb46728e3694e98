SELECT page_no, row_in_page,
       studies.protocolSection.identificationModule.nctId AS nct_id,
       coalesce(studies.protocolSection.statusModule.overallStatus, 'UNKNOWN') AS overall_status,
       studies.protocolSection.designModule.enrollmentInfo.count AS enrollment_count,
       coalesce(studies.protocolSection.designModule.designInfo.maskingInfo.masking, 'NONE') AS masking,
       studies.protocolSection.oversightModule.oversightHasDmc AS has_dmc,
       'UNKNOWN' AS time_perspective
FROM raw_studies
WHERE ingest_date = DATE '2025-10-05'
