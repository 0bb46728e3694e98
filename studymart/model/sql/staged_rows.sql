-- The distinct rows of all nine tables, each reduced to its key, its stamp and its number of nulls.
SELECT table_name, cells[1] AS key, etl_created_at, len(cells) - list_count(cells) AS nulls
FROM (SELECT 'studies' AS table_name, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells, etl_created_at FROM stg_studies
      UNION SELECT 'sponsors', list_value(UNPACK(COLUMNS(*)::VARCHAR)), etl_created_at FROM stg_sponsors
      UNION SELECT 'conditions', list_value(UNPACK(COLUMNS(*)::VARCHAR)), etl_created_at FROM stg_conditions
      UNION SELECT 'interventions', list_value(UNPACK(COLUMNS(*)::VARCHAR)), etl_created_at FROM stg_interventions
      UNION SELECT 'sites', list_value(UNPACK(COLUMNS(*)::VARCHAR)), etl_created_at FROM stg_sites
      UNION SELECT replace(model, 'fact_', '') || 's', [link_key, study_key, entity_key], etl_created_at
      FROM staged_links)
