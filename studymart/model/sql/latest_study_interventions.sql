SELECT * FROM stg_study_interventions
QUALIFY row_number() OVER (PARTITION BY study_intervention_key ORDER BY etl_created_at DESC) = 1
