SELECT 'exactly_one_lead' AS rule_name, study_key, count(*) FILTER (is_lead) AS links_found
FROM latest_studies LEFT JOIN latest_study_sponsors USING (study_key)
GROUP BY study_key
HAVING links_found <> 1
UNION ALL
SELECT 'at_least_one_condition', study_key, 0 FROM latest_studies ANTI JOIN latest_study_conditions USING (study_key)
UNION ALL
SELECT 'interventional_has_intervention', study_key, 0
FROM latest_studies ANTI JOIN latest_study_interventions USING (study_key)
WHERE study_type = 'INTERVENTIONAL'
