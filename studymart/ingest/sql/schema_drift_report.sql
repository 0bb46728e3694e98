WITH RECURSIVE nodes(ingest_date, page_no, path, value) AS (
    SELECT ingest_date, page_no, '', page FROM kept_replies
    UNION ALL
    SELECT ingest_date, page_no, path || coalesce('.' || key, '[]'), child
    FROM (SELECT ingest_date, page_no, path, unnest(json_keys(value)) AS key,
                 unnest(if(json_type(value) = 'OBJECT', json_extract(value, '$.*'), json_extract(value, '$[*]')))
                     AS child
          FROM nodes
          WHERE json_type(value) IN ('OBJECT', 'ARRAY'))
)
SELECT ingest_date, path[2:] AS path,
       CASE json_type(value) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'float'
                             WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                             ELSE coalesce(lower(json_type(value)), 'null') END AS json_type,
       count(*) AS occurrences, count(DISTINCT page_no) AS page_count
FROM nodes
WHERE nodes.path <> ''
GROUP BY 1, 2, 3
