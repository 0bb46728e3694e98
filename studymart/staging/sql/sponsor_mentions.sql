SELECT DISTINCT ingest_date, page_no, row_in_page, list_position, nct_id, role, sponsor_name, sponsor_class,
                has_named_lead
FROM mentioned_sponsors
