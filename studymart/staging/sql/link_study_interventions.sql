SELECT DISTINCT study_intervention_key, study_key, intervention_key, etl_created_at FROM mentioned_interventions
