SELECT * FROM staged_links
QUALIFY row_number() OVER (PARTITION BY model, link_key ORDER BY etl_created_at DESC) = 1
