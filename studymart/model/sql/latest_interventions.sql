SELECT * FROM stg_interventions
QUALIFY row_number() OVER (PARTITION BY intervention_key ORDER BY etl_created_at DESC) = 1
