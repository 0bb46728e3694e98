WITH monthly AS (
    SELECT site_key, month, count(*) AS running, count(*) FILTER (month = first_month) AS starting
    FROM (SELECT study_key, first_month,
                 unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS month
          FROM latest_studies)
    JOIN (SELECT DISTINCT study_key, site_key FROM latest_study_sites) USING (study_key)
    GROUP BY ALL
)
SELECT site_key, sum(starting)::BIGINT AS studies, max(running) AS peak_studies,
       first(month ORDER BY running DESC, month) AS peak_month
FROM monthly
GROUP BY site_key
