WITH marks AS (
    SELECT model, max(etl_created_at) FILTER (etl_created_at < TIMESTAMP '2025-09-01') AS high_water
    FROM (SELECT 'fact_study_' || unnest(['sponsor', 'condition', 'intervention', 'site']) AS model)
    LEFT JOIN staged_links USING (model)
    GROUP BY model
), keys AS (
    SELECT model, count(*) FILTER (etl_created_at <= high_water) AS old, count(*) - old AS new
    FROM staged_links JOIN marks USING (model)
    GROUP BY model, link_key
)
SELECT model, high_water, coalesce(sum(new), 0)::BIGINT AS delta_rows, coalesce(sum(old), 0)::BIGINT AS skipped_rows,
       count(*) FILTER (old = 0) AS keys_inserted, count(*) FILTER (old > 0 AND new > 0) AS keys_replaced,
       count(*) FILTER (new = 0) AS keys_untouched
FROM marks LEFT JOIN keys USING (model)
GROUP BY ALL
