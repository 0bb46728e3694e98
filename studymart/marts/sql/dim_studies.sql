SELECT study_key, nct_id, brief_title, official_title, acronym, brief_summary, detailed_description,
       overall_status, why_stopped, is_active,
       start_date, start_date_type, completion_date, completion_date_type,
       primary_completion_date, primary_completion_date_type, source_last_updated_date, source_last_updated_date_type,
       if(length(start_date) = 7, first_month, NULL) AS start_date_parsed,
       if(length(completion_date) = 7, last_month, NULL) AS completion_date_parsed,
       study_type, allocation, intervention_model, primary_purpose, masking, masking_description,
       patient_registry, target_duration, enrollment_count,
       CASE WHEN known_enrollment IS NULL THEN 'Unknown' WHEN known_enrollment < 100 THEN 'Small'
            WHEN known_enrollment < 1000 THEN 'Medium' ELSE 'Large' END AS enrollment_category,
       healthy_volunteers, sex, minimum_age_years, maximum_age_years,
       CASE WHEN minimum_age_years >= 65 THEN 'Seniors' WHEN minimum_age_years >= 18 THEN 'Adults'
            WHEN maximum_age_years < 18 THEN 'Pediatric' ELSE 'All Ages' END AS age_group,
       has_expanded_access, has_dmc,
       TIMESTAMP '2025-10-08' AS dbt_created_at, TIMESTAMP '2025-10-08' AS dbt_updated_at, etl_created_at
FROM latest_studies
