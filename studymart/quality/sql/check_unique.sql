SELECT *, count(*) AS n_records
FROM (SELECT 'dim_studies' AS model, 'nct_id' AS column_name, nct_id AS repeated_value FROM latest_studies
      UNION ALL SELECT 'dim_sponsors', 'sponsor_name', sponsor_name FROM latest_sponsors
      UNION ALL SELECT 'dim_conditions', 'condition_name', condition_name FROM latest_conditions)
GROUP BY ALL
HAVING count(repeated_value) > 1
