SELECT country, month_start, count(*) AS running, count(*) FILTER (month_start = first_month) AS starting,
       count(*) FILTER (month_start = last_month) AS ending
FROM (SELECT study_key, first_month, last_month,
             unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS month_start
      FROM latest_studies)
JOIN (SELECT DISTINCT study_key, country FROM latest_study_sites JOIN latest_sites USING (site_key)) USING (study_key)
WHERE country <> ''
GROUP BY ALL
