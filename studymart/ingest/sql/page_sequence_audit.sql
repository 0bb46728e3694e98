SELECT ingest_date, page_no,
       page_no - lag(page_no, 1, 0) OVER day - 1 AS missing_before,
       page_token IS DISTINCT FROM lag(next_page_token) OVER day AS chain_broken,
       nullif(min(page_no) OVER (PARTITION BY ingest_date, body), page_no) AS repeat_of,
       replies, bad_replies
FROM kept_replies
JOIN (SELECT ingest_date, page_no, count(*) AS replies, count(*) FILTER (NOT is_good) AS bad_replies
      FROM decoded_replies GROUP BY ALL) USING (ingest_date, page_no)
WINDOW day AS (PARTITION BY ingest_date ORDER BY page_no)
