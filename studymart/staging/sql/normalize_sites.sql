SELECT site_key, element.facility AS facility_name, element.city, element.state, element.zip, element.country,
       element.geoPoint.lat AS latitude, element.geoPoint.lon AS longitude, etl_created_at
FROM mentioned_sites
QUALIFY row_number() OVER (PARTITION BY ingest_date, site_key ORDER BY page_no, row_in_page, list_position) = 1
