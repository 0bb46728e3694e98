WITH led AS (
    SELECT DISTINCT sponsor_key, study_key, is_active, overall_status, known_enrollment
    FROM latest_study_sponsors JOIN latest_studies USING (study_key)
    WHERE is_lead
)
SELECT sponsor_key, sponsor_name, sponsor_class,
       (SELECT count(*) FROM led WHERE sponsor_key = s.sponsor_key) AS led_studies,
       (SELECT count(DISTINCT study_key) FROM latest_study_sponsors JOIN latest_studies USING (study_key)
        WHERE sponsor_key = s.sponsor_key AND is_collaborator) AS collaborated_studies,
       (SELECT count(*) FROM led WHERE sponsor_key = s.sponsor_key AND is_active) AS active_studies,
       (SELECT count(*) FROM led WHERE sponsor_key = s.sponsor_key AND overall_status IN ('TERMINATED', 'WITHDRAWN'))
           AS stopped_studies,
       coalesce((SELECT sum(known_enrollment) FROM led WHERE sponsor_key = s.sponsor_key), 0)::BIGINT
           AS total_enrollment,
       (SELECT count(DISTINCT condition_key) FROM led JOIN latest_study_conditions USING (study_key)
        WHERE sponsor_key = s.sponsor_key) AS conditions,
       (SELECT count(DISTINCT site_key) FROM led JOIN latest_study_sites USING (study_key)
        WHERE sponsor_key = s.sponsor_key) AS sites
FROM latest_sponsors s
