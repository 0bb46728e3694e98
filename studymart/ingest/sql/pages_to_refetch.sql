SELECT ingest_date, page_no, count(*) OVER same_page AS attempts, page_token, http_status,
       if(http_status = 200, 'bad_body', 'http_error') AS problem, fetched_at
FROM decoded_replies
WINDOW same_page AS (PARTITION BY ingest_date, page_no)
QUALIFY NOT bool_or(is_good) OVER same_page AND fetch_id = max(fetch_id) OVER same_page
UNION ALL
SELECT expected.ingest_date, expected.page_no, 0, earlier.next_page_token, NULL, NULL, NULL
FROM (SELECT ingest_date, unnest(range(1, max(page_no))) AS page_no FROM api_pages GROUP BY ingest_date) AS expected
ANTI JOIN api_pages USING (ingest_date, page_no)
LEFT JOIN (SELECT * FROM kept_replies WHERE page_no > 0) AS earlier
    ON earlier.ingest_date = expected.ingest_date AND earlier.page_no = expected.page_no - 1
