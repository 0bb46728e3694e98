SELECT DISTINCT study_site_key, study_key, site_key, etl_created_at FROM mentioned_sites
