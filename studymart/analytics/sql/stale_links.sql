SELECT model, link_key, study_key, entity_key, l.etl_created_at AS last_seen_at, min(s.etl_created_at) AS missing_since
FROM latest_links l JOIN stg_studies s USING (study_key)
WHERE s.etl_created_at > l.etl_created_at
GROUP BY ALL
