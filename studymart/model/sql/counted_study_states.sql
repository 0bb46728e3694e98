-- The study states, each with the study's numbers of links as of that day.
SELECT s.*,
       count(*) FILTER (model = 'fact_study_sponsor') AS num_sponsors,
       count(*) FILTER (model = 'fact_study_condition') AS num_conditions,
       count(*) FILTER (model = 'fact_study_intervention') AS num_interventions,
       count(*) FILTER (model = 'fact_study_site') AS num_sites
FROM study_states s
LEFT JOIN (SELECT * FROM staged_links JOIN (SELECT DISTINCT day FROM study_states) ON etl_created_at::DATE <= day
           QUALIFY row_number() OVER (PARTITION BY day, model, link_key ORDER BY etl_created_at DESC) = 1)
     USING (day, study_key)
GROUP BY ALL
