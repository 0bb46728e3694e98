SELECT date_trunc('minute', fetched_at) AS minute_start, count(*) AS replies,
       count(*) FILTER (http_status <> 200) AS http_errors,
       count(*) FILTER (http_status = 200 AND NOT is_good) AS bad_bodies,
       coalesce(sum(json_array_length(page, '$.studies')) FILTER (is_good), 0)::BIGINT AS studies_received,
       replies > 50 AS over_limit
FROM decoded_replies
GROUP BY minute_start
