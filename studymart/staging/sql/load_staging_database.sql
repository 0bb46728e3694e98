SELECT table_name, etl_created_at, count(*) AS row_count, sum(nulls)::BIGINT AS null_cells,
       min(key) AS min_key, max(key) AS max_key
FROM staged_rows
GROUP BY ALL
