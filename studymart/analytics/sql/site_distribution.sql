SELECT CASE grouping(country, state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'world' END
           AS geo_level,
       country, state AS site_state, city, count(DISTINCT site_key) AS sites, count(DISTINCT study_key) AS studies,
       count(DISTINCT study_key) FILTER (is_active) AS active_studies
FROM latest_sites
LEFT JOIN (SELECT site_key, study_key, is_active FROM latest_study_sites JOIN latest_studies USING (study_key))
     USING (site_key)
GROUP BY ROLLUP (country, state, city)
HAVING sites > 0
