SELECT DISTINCT condition_key, condition_name, etl_created_at FROM mentioned_conditions
