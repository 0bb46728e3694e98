-- The rows of the four link tables, under the names of their facts.
SELECT 'fact_study_sponsor' AS model, study_sponsor_key AS link_key, study_key, sponsor_key AS entity_key,
       etl_created_at
FROM stg_study_sponsors
UNION ALL SELECT 'fact_study_condition', * FROM stg_study_conditions
UNION ALL SELECT 'fact_study_intervention', * FROM stg_study_interventions
UNION ALL SELECT 'fact_study_site', * FROM stg_study_sites
