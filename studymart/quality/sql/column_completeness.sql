WITH filled AS (
    SELECT 'studies' AS table_name, etl_created_at, coalesce(COLUMNS(* EXCLUDE (study_key, etl_created_at))::TEXT, '')
    FROM (SELECT DISTINCT * FROM stg_studies)
    UNION ALL BY NAME
    SELECT 'sponsors' AS table_name, etl_created_at, coalesce(COLUMNS('_name|_class'), '')
    FROM (SELECT DISTINCT * FROM stg_sponsors)
    UNION ALL BY NAME
    SELECT 'conditions' AS table_name, etl_created_at, coalesce(COLUMNS('_name'), '')
    FROM (SELECT DISTINCT * FROM stg_conditions)
    UNION ALL BY NAME
    SELECT 'interventions' AS table_name, etl_created_at, coalesce(COLUMNS('_type|_name|_description'), '')
    FROM (SELECT DISTINCT * FROM stg_interventions)
    UNION ALL BY NAME
    SELECT 'sites' AS table_name, etl_created_at, coalesce(COLUMNS(* EXCLUDE (site_key, etl_created_at))::TEXT, '')
    FROM (SELECT DISTINCT * FROM stg_sites)
)
SELECT *,
       filled_share - lag(filled_share) OVER (PARTITION BY table_name, column_name ORDER BY etl_created_at)
           AS share_change
FROM (SELECT table_name, column_name, etl_created_at, count(*) AS load_rows,
             count(*) FILTER (cell <> '') AS filled_rows, filled_rows / load_rows AS filled_share
      FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, etl_created_at)) INTO NAME column_name VALUE cell)
      GROUP BY table_name, column_name, etl_created_at)
