SELECT * FROM stg_sponsors
QUALIFY row_number() OVER (PARTITION BY sponsor_key ORDER BY etl_created_at DESC) = 1
