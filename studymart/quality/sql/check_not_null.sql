SELECT 'dim_studies' AS model, 'brief_title' AS column_name, study_key AS row_key
FROM latest_studies WHERE brief_title IS NULL
UNION ALL SELECT 'dim_studies', 'overall_status', study_key FROM latest_studies WHERE overall_status IS NULL
UNION ALL SELECT 'dim_sponsors', 'sponsor_class', sponsor_key FROM latest_sponsors WHERE sponsor_class IS NULL
UNION ALL SELECT 'dim_interventions', 'intervention_type', intervention_key
FROM latest_interventions WHERE intervention_type IS NULL
