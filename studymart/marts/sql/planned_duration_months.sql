SELECT study_key,
       if(length(start_date) = 7 AND length(completion_date) = 7, months, NULL) AS planned_duration_months,
       months AS duration_any_date_months
FROM (SELECT *, date_diff('month', first_month, last_month)::INTEGER AS months FROM latest_studies)
