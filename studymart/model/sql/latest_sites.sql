SELECT * FROM stg_sites
QUALIFY row_number() OVER (PARTITION BY site_key ORDER BY etl_created_at DESC) = 1
