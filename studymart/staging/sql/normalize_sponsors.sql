SELECT sponsor_key, sponsor_name, sponsor_class, etl_created_at
FROM mentioned_sponsors
WHERE has_named_lead
QUALIFY row_number() OVER (PARTITION BY ingest_date, sponsor_key ORDER BY page_no, row_in_page, list_position) = 1
