SELECT site_key,
       (row_number() OVER (PARTITION BY site_key ORDER BY round(distance_km * 1000), neighbour_key))::INTEGER AS place,
       neighbour_key, distance_km
FROM site_distances
WHERE distance_km <= 50
  AND neighbour_key IN (SELECT site_key FROM latest_study_sites JOIN latest_studies USING (study_key) WHERE is_active)
QUALIFY place <= 3
