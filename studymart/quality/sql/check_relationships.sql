SELECT model, 'study_key' AS column_name, link_key AS row_key, study_key AS missing_key
FROM latest_links
WHERE study_key NOT IN (SELECT study_key FROM stg_studies)
UNION ALL
SELECT model, replace(model, 'fact_study_', '') || '_key', link_key, entity_key
FROM latest_links
ANTI JOIN staged_rows ON table_name = replace(model, 'fact_study_', '') || 's' AND key = entity_key
