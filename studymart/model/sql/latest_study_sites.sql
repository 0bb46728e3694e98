SELECT * FROM stg_study_sites
QUALIFY row_number() OVER (PARTITION BY study_site_key ORDER BY etl_created_at DESC) = 1
