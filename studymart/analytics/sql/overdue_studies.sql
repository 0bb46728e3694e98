SELECT study_key, nct_id, overall_status,
       date_diff('month', last_month, DATE '2025-10-01')::INTEGER AS months_past_completion,
       date_diff('month', verified_month, DATE '2025-10-01')::INTEGER AS months_unverified
FROM latest_studies
WHERE is_active AND (months_past_completion > 0 OR months_unverified > 24 OR months_unverified IS NULL)
