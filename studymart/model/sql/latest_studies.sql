-- Each study's latest row, with its activity and its enrollment where that is positive.
SELECT *,
       (overall_status IN ('RECRUITING', 'ACTIVE_NOT_RECRUITING', 'ENROLLING_BY_INVITATION')) IS TRUE AS is_active,
       CASE WHEN enrollment_count > 0 THEN enrollment_count END AS known_enrollment
FROM dated_studies
QUALIFY row_number() OVER (PARTITION BY study_key ORDER BY etl_created_at DESC) = 1
