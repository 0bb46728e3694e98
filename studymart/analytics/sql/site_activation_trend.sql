WITH activations AS (
    SELECT study_key, site_key, min(etl_created_at)::DATE AS activation_date,
           min(min(etl_created_at)::DATE) OVER (PARTITION BY site_key) AS debut
    FROM stg_study_sites
    GROUP BY study_key, site_key
)
SELECT *, (sum(activations) OVER (PARTITION BY country ORDER BY activation_date))::BIGINT AS cumulative_activations
FROM (SELECT activation_date, nullif(country, '') AS country, count(*) AS activations,
             count(DISTINCT study_key) AS studies,
             count(DISTINCT site_key) FILTER (debut = activation_date) AS new_sites
      FROM activations LEFT JOIN latest_sites USING (site_key)
      GROUP BY 1, 2)
