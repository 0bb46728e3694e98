SELECT md5('2025-10-08|' || study_key) AS snapshot_key, 20251008 AS snapshot_date_key,
       study_key, overall_status, enrollment_count,
       count(*) FILTER (model = 'fact_study_sponsor') AS num_sponsors,
       count(*) FILTER (model = 'fact_study_condition') AS num_conditions,
       count(*) FILTER (model = 'fact_study_intervention') AS num_interventions,
       count(*) FILTER (model = 'fact_study_site') AS num_sites,
       is_active, TIMESTAMP '2025-10-08' AS created_at
FROM latest_studies LEFT JOIN latest_links USING (study_key)
GROUP BY study_key, overall_status, enrollment_count, is_active
