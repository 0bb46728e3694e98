WITH marts(model, column_count, table_name) AS (
    VALUES ('dim_studies', 40, 'studies'), ('dim_sponsors', 4, 'sponsors'), ('dim_conditions', 3, 'conditions'),
           ('dim_interventions', 5, 'interventions'), ('dim_sites', 7, 'sites'),
           ('fact_study_sponsor', 6, 'study_sponsors'), ('fact_study_condition', 4, 'study_conditions'),
           ('fact_study_intervention', 4, 'study_interventions'), ('fact_study_site', 4, 'study_sites'),
           ('fact_study_snapshot', 11, 'snapshot')
), keys AS (
    SELECT table_name, key, etl_created_at FROM staged_rows
    UNION ALL SELECT 'snapshot', md5('2025-10-08|' || study_key), TIMESTAMP '2025-10-08' FROM stg_studies
)
SELECT model, column_count, count(DISTINCT key) AS row_count, min(key) AS min_key, max(key) AS max_key,
       max(etl_created_at) AS newest_stamp
FROM marts LEFT JOIN keys USING (table_name)
GROUP BY ALL
