-- Every element of a kept page, with its protocol section decoded once more if it is a string.
SELECT *,
       CASE WHEN json_type(raw) = 'VARCHAR' THEN try_cast(raw ->> '$' AS JSON) ELSE raw END AS section,
       section ->> '$.identificationModule.nctId' AS nct_id,
       CASE WHEN json_type(raw) = 'VARCHAR' AND NOT json_valid(raw ->> '$') THEN 'unparsable'
            WHEN json_type(section) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN coalesce(nct_id, '') = '' THEN 'missing_id'
            ELSE 'accepted' END AS outcome
FROM (SELECT * EXCLUDE (element), element -> '$.protocolSection' AS raw
      FROM (SELECT ingest_date, page_no, next_page_token,
                   unnest(range(json_array_length(page, '$.studies')::BIGINT))::INTEGER AS row_in_page,
                   unnest(page -> '$.studies[*]') AS element
            FROM kept_replies))
