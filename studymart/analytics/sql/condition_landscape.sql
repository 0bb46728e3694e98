WITH linked AS (
    SELECT DISTINCT condition_key, study_key, is_active, overall_status, known_enrollment
    FROM latest_study_conditions JOIN latest_studies USING (study_key)
)
SELECT condition_key, condition_name, count(study_key) AS studies, count(*) FILTER (is_active) AS active_studies,
       avg(CASE WHEN overall_status IN ('TERMINATED', 'WITHDRAWN') THEN 1 WHEN overall_status = 'COMPLETED' THEN 0 END)
           AS stop_rate,
       median(known_enrollment::DOUBLE) AS median_enrollment,
       (SELECT count(DISTINCT sponsor_key) FROM linked JOIN latest_study_sponsors USING (study_key)
        WHERE is_lead AND condition_key = c.condition_key) AS lead_sponsors
FROM latest_conditions c LEFT JOIN linked USING (condition_key)
GROUP BY c.condition_key, condition_name
