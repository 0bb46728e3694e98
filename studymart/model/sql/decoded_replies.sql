-- Every reply, with its body as JSON if it is valid, and whether it is a page of studies.
SELECT *,
       CASE WHEN http_status = 200 AND json_valid(body) THEN body::JSON END AS page,
       coalesce(json_type(page, '$.studies') = 'ARRAY', false) AS is_good,
       page ->> '$.nextPageToken' AS next_page_token
FROM api_pages
