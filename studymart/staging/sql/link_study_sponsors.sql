SELECT DISTINCT study_sponsor_key, study_key, sponsor_key, role = 'lead' AS is_lead, role = 'collab' AS is_collaborator,
                etl_created_at
FROM mentioned_sponsors
WHERE has_named_lead
