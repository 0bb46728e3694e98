SELECT ingest_date, page_no, count(*) AS row_count, count(DISTINCT row_in_page) AS distinct_positions,
       count(*) FILTER (studies.protocolSection.identificationModule.nctId <> '') AS rows_with_id,
       count(next_page_token) AS rows_with_token,
       coalesce(sum(len(studies.protocolSection.contactsLocationsModule.locations)), 0)::BIGINT AS location_entries
FROM raw_studies
GROUP BY ALL
