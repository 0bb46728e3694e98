WITH dated AS (
    SELECT date_trunc('quarter', first_month) AS started, date_trunc('quarter', last_month) AS completed
    FROM latest_studies
), quarters AS (
    SELECT q, (SELECT count(*) FROM dated WHERE started = q) AS starts,
           (SELECT count(*) FROM dated WHERE completed = q) AS completions
    FROM (SELECT unnest(generate_series(min(least(started, completed)), max(greatest(started, completed)),
                                        INTERVAL 3 MONTH)) AS q
          FROM dated)
)
SELECT year(q)::INTEGER AS year, quarter(q)::INTEGER AS quarter, starts, completions,
       starts - lag(starts, 4) OVER (ORDER BY q) AS starts_change,
       (sum(starts) OVER (ORDER BY q))::BIGINT AS cumulative_starts,
       (sum(completions) OVER (ORDER BY q))::BIGINT AS cumulative_completions
FROM quarters
