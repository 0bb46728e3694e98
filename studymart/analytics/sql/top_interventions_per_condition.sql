SELECT condition_key,
       (row_number() OVER (PARTITION BY condition_key ORDER BY studies DESC, intervention_key))::INTEGER AS place,
       condition_name, intervention_key, intervention_type, intervention_name, studies
FROM (SELECT condition_key, intervention_key, count(DISTINCT study_key) AS studies
      FROM latest_study_conditions JOIN latest_study_interventions USING (study_key)
      GROUP BY ALL)
JOIN latest_conditions USING (condition_key)
JOIN latest_interventions USING (intervention_key)
QUALIFY place <= 5
