SELECT md5(strftime(day, '%Y-%m-01|') || study_key) AS snapshot_key,
       strftime(day, '%Y%m01')::INTEGER AS snapshot_date_key,
       study_key, overall_status, enrollment_count, num_sponsors, num_conditions, num_interventions, num_sites,
       is_active
FROM counted_study_states
QUALIFY day = min(day) OVER (PARTITION BY date_trunc('month', day))
