WITH steps AS (
    SELECT *, lag(overall_status, 1, overall_status) OVER (PARTITION BY study_key ORDER BY etl_created_at) AS before,
           before IS DISTINCT FROM overall_status AS changed
    FROM (SELECT DISTINCT study_key, overall_status, etl_created_at FROM stg_studies)
)
SELECT study_key, count(*) AS loads_seen, last(overall_status ORDER BY etl_created_at) AS current_status,
       last(before ORDER BY etl_created_at) FILTER (changed) AS previous_status,
       count(*) FILTER (changed) AS status_changes,
       coalesce(max(etl_created_at) FILTER (changed), min(etl_created_at)) AS status_since
FROM steps
GROUP BY study_key
