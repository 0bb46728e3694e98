SELECT * FROM stg_study_conditions
QUALIFY row_number() OVER (PARTITION BY study_condition_key ORDER BY etl_created_at DESC) = 1
