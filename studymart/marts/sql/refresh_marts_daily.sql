SELECT md5(day || '|' || study_key) AS snapshot_key, strftime(day, '%Y%m%d')::INTEGER AS snapshot_date_key,
       study_key, overall_status, enrollment_count, num_sponsors, num_conditions, num_interventions, num_sites,
       is_active
FROM counted_study_states
