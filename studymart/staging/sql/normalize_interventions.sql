SELECT intervention_key, element.type AS intervention_type, element.name AS intervention_name,
       element.description AS intervention_description, etl_created_at
FROM mentioned_interventions
QUALIFY row_number() OVER (PARTITION BY ingest_date, intervention_key ORDER BY page_no, row_in_page, list_position) = 1
