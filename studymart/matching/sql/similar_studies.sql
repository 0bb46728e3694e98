WITH subjects AS (
    SELECT *, count(*) OVER (PARTITION BY study_key) AS size
    FROM (SELECT DISTINCT study_key, model, entity_key FROM latest_links
          WHERE model IN ('fact_study_condition', 'fact_study_intervention'))
    QUALIFY size >= 4
)
SELECT a.study_key AS study_a, b.study_key AS study_b, count(*) AS shared,
       shared / (a.size + b.size - shared) AS similarity
FROM subjects a JOIN subjects b USING (model, entity_key)
WHERE a.study_key < b.study_key
GROUP BY a.study_key, b.study_key, a.size, b.size
HAVING 5 * shared >= 4 * (a.size + b.size - shared)
