SELECT ingest_date, page_no, row_in_page, outcome, CASE WHEN outcome = 'accepted' THEN nct_id END AS nct_id
FROM fetched_elements
