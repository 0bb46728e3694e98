SELECT study_key, nct_id, brief_title, overall_status,
       ARRAY(SELECT DISTINCT sponsor_name FROM latest_study_sponsors JOIN latest_sponsors USING (sponsor_key)
             WHERE study_key = s.study_key AND is_lead AND sponsor_name <> '' ORDER BY 1) AS lead_sponsors,
       ARRAY(SELECT DISTINCT sponsor_name FROM latest_study_sponsors JOIN latest_sponsors USING (sponsor_key)
             WHERE study_key = s.study_key AND is_collaborator AND sponsor_name <> '' ORDER BY 1) AS collaborators,
       ARRAY(SELECT DISTINCT condition_name FROM latest_study_conditions JOIN latest_conditions USING (condition_key)
             WHERE study_key = s.study_key AND condition_name <> '' ORDER BY 1) AS conditions,
       ARRAY(SELECT DISTINCT intervention_name
             FROM latest_study_interventions JOIN latest_interventions USING (intervention_key)
             WHERE study_key = s.study_key AND intervention_name <> '' ORDER BY 1) AS interventions,
       ARRAY(SELECT DISTINCT country FROM latest_study_sites JOIN latest_sites USING (site_key)
             WHERE study_key = s.study_key AND country <> '' ORDER BY 1) AS countries
FROM latest_studies s
