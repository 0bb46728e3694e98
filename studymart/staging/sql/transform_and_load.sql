WITH candidates AS (
    SELECT ingest_date, 'studies' AS table_name, study_key AS key FROM landed_documents
    UNION ALL
    SELECT ingest_date, unnest(['sponsors', 'study_sponsors']), unnest([sponsor_key, study_sponsor_key])
    FROM mentioned_sponsors WHERE has_named_lead
    UNION ALL
    SELECT ingest_date, unnest(['conditions', 'study_conditions']), unnest([condition_key, study_condition_key])
    FROM mentioned_conditions
    UNION ALL
    SELECT ingest_date, unnest(['interventions', 'study_interventions']),
           unnest([intervention_key, study_intervention_key])
    FROM mentioned_interventions
    UNION ALL
    SELECT ingest_date, unnest(['sites', 'study_sites']), unnest([site_key, study_site_key]) FROM mentioned_sites
)
SELECT ingest_date, table_name, count(key) AS rows_in, count(DISTINCT key) AS rows_loaded,
       rows_in - rows_loaded AS duplicates, min(key) AS min_key, max(key) AS max_key
FROM (SELECT DISTINCT ingest_date FROM raw_studies) CROSS JOIN table_names
LEFT JOIN candidates USING (ingest_date, table_name)
GROUP BY ingest_date, table_name
