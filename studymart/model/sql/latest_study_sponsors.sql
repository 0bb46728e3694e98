SELECT * FROM stg_study_sponsors
QUALIFY row_number() OVER (PARTITION BY study_sponsor_key ORDER BY etl_created_at DESC) = 1
