SELECT study_key, arg_min(last_month, etl_created_at) AS first_completion,
       arg_max(last_month, etl_created_at) AS current_completion,
       date_diff('month', first_completion, current_completion)::INTEGER AS months_slipped,
       count(*) FILTER (last_month > before) AS postponements, count(*) FILTER (last_month < before) AS advances,
       max(etl_created_at) FILTER (last_month <> before) AS last_moved_at
FROM (SELECT *, lag(last_month) OVER (PARTITION BY study_key ORDER BY etl_created_at) AS before
      FROM dated_studies
      WHERE last_month IS NOT NULL)
GROUP BY study_key
