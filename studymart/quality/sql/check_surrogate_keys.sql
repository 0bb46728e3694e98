SELECT table_name, stored_key, left(md5(hashed), 16) AS expected_key, count(*) AS n_rows
FROM (SELECT 'studies' AS table_name, study_key AS stored_key, nct_id AS hashed FROM stg_studies
      UNION ALL SELECT 'sponsors', sponsor_key, sponsor_name FROM stg_sponsors
      UNION ALL SELECT 'conditions', condition_key, condition_name FROM stg_conditions
      UNION ALL SELECT 'interventions', intervention_key, concat_ws('|', intervention_type, intervention_name)
      FROM stg_interventions
      UNION ALL SELECT 'sites', site_key, concat_ws('|', facility_name, city, country) FROM stg_sites
      UNION ALL SELECT 'study_sponsors', study_sponsor_key,
                       concat_ws('|', study_key, sponsor_key, if(is_lead, 'lead', 'collab'))
      FROM stg_study_sponsors
      UNION ALL SELECT replace(model, 'fact_', '') || 's', link_key, concat_ws('|', study_key, entity_key)
      FROM staged_links WHERE model <> 'fact_study_sponsor')
WHERE stored_key <> expected_key
GROUP BY ALL
