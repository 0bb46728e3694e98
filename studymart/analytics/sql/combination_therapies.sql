WITH tested AS (
    SELECT *, count(*) OVER (PARTITION BY intervention_key) AS studies
    FROM (SELECT DISTINCT study_key, intervention_key FROM latest_study_interventions)
)
SELECT a.intervention_key AS intervention_a, b.intervention_key AS intervention_b,
       count(*) AS studies_both, a.studies AS studies_a, b.studies AS studies_b,
       count(*) * (SELECT count(DISTINCT study_key) FROM tested) / (a.studies * b.studies) AS lift
FROM tested a JOIN tested b ON a.study_key = b.study_key AND a.intervention_key < b.intervention_key
GROUP BY a.intervention_key, b.intervention_key, a.studies, b.studies
HAVING studies_both >= 2
