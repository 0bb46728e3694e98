SELECT model, study_key, entity_key, count(*) AS n_records
FROM latest_links
WHERE model <> 'fact_study_sponsor'
GROUP BY ALL
HAVING n_records > 1
