WITH pairs AS (
    SELECT a.sponsor_key AS lead_key, b.sponsor_key AS collaborator_key, count(DISTINCT study_key) AS studies
    FROM latest_study_sponsors a JOIN latest_study_sponsors b USING (study_key)
    WHERE a.is_lead AND b.is_collaborator AND a.sponsor_key <> b.sponsor_key
    GROUP BY ALL
)
SELECT *,
       studies / (SELECT count(DISTINCT study_key) FROM latest_study_sponsors
                  WHERE is_lead AND sponsor_key = p.lead_key) AS share_of_led,
       EXISTS (SELECT 1 FROM pairs WHERE lead_key = p.collaborator_key AND collaborator_key = p.lead_key) AS reciprocal
FROM pairs p
