SELECT ingest_date, page_no, row_in_page, next_page_token, nct_id,
       section ->> '$.identificationModule.briefTitle' AS brief_title,
       try_cast(section ->> '$.designModule.enrollmentInfo.count' AS BIGINT) AS enrollment_count,
       CASE WHEN json_type(section, '$.contactsLocationsModule.locations') = 'ARRAY'
            THEN json_array_length(section, '$.contactsLocationsModule.locations')::INTEGER END AS location_count
FROM fetched_elements
