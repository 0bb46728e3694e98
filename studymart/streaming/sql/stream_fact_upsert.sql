SELECT study_site_key, study_key, site_key, first_loaded_at, etl_created_at
FROM latest_study_sites
JOIN (SELECT study_site_key, min(etl_created_at) AS first_loaded_at FROM stg_study_sites GROUP BY ALL)
USING (study_site_key)
