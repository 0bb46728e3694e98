SELECT day AS snapshot_date, from_status, overall_status AS to_status, count(*) AS studies
FROM (SELECT *, lag(overall_status, 1, overall_status) OVER (PARTITION BY study_key ORDER BY day) AS from_status
      FROM study_states)
WHERE from_status IS DISTINCT FROM overall_status
GROUP BY ALL
