WITH starts AS (
    SELECT * FROM (SELECT DISTINCT study_key, overall_status, enrollment_count, etl_created_at FROM stg_studies)
    QUALIFY (overall_status, enrollment_count) IS DISTINCT FROM
            lag((overall_status, enrollment_count)) OVER (PARTITION BY study_key ORDER BY etl_created_at)
)
SELECT study_key, (row_number() OVER history)::INTEGER AS version_no, overall_status, enrollment_count,
       etl_created_at AS valid_from, lead(etl_created_at) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY study_key ORDER BY etl_created_at)
