-- Each study's first document of each day.
SELECT * FROM landed_documents
QUALIFY row_number() OVER (PARTITION BY ingest_date, nct_id ORDER BY page_no, row_in_page) = 1
