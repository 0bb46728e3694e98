WITH placed AS (
    SELECT site_key, floor(latitude)::INTEGER AS cell_lat,
           if(longitude = 180, -180, floor(longitude))::INTEGER AS cell_lon
    FROM located_sites
), recruiting AS (
    SELECT DISTINCT study_key, cell_lat AS lat, cell_lon AS lon
    FROM placed JOIN latest_study_sites USING (site_key) JOIN latest_studies USING (study_key)
    WHERE overall_status = 'RECRUITING'
)
SELECT cell_lat, cell_lon, sites,
       count(DISTINCT study_key) FILTER (lat = cell_lat AND lon = cell_lon) AS recruiting_studies,
       count(DISTINCT study_key) AS nearby_recruiting_studies, nearby_recruiting_studies < 5 AS underserved
FROM (SELECT cell_lat, cell_lon, count(*) AS sites FROM placed GROUP BY ALL)
LEFT JOIN recruiting ON abs(lat - cell_lat) <= 1 AND abs(lon - cell_lon) IN (0, 1, 359)
GROUP BY cell_lat, cell_lon, sites
