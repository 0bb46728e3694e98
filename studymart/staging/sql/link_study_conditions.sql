SELECT DISTINCT study_condition_key, study_key, condition_key, etl_created_at FROM mentioned_conditions
