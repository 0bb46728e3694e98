-- Each study's latest row as of every day on which studies were loaded.
SELECT day, study_key, overall_status, enrollment_count, study_type,
       (overall_status IN ('RECRUITING', 'ACTIVE_NOT_RECRUITING', 'ENROLLING_BY_INVITATION')) IS TRUE AS is_active
FROM stg_studies JOIN (SELECT DISTINCT etl_created_at::DATE AS day FROM stg_studies) ON etl_created_at::DATE <= day
QUALIFY row_number() OVER (PARTITION BY day, study_key ORDER BY etl_created_at DESC) = 1
