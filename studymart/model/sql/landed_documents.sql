-- The landed documents that have an id.
SELECT ingest_date, page_no, row_in_page, ingest_date::TIMESTAMP AS etl_created_at,
       studies.protocolSection AS doc,
       studies.protocolSection.identificationModule.nctId AS nct_id,
       left(md5(nct_id), 16) AS study_key
FROM raw_studies
WHERE nct_id <> ''
