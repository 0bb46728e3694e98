-- Each page's last good reply.
SELECT * FROM decoded_replies WHERE is_good
QUALIFY row_number() OVER (PARTITION BY ingest_date, page_no ORDER BY fetch_id DESC) = 1
