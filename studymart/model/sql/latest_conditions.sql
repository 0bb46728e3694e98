SELECT * FROM stg_conditions
QUALIFY row_number() OVER (PARTITION BY condition_key ORDER BY etl_created_at DESC) = 1
