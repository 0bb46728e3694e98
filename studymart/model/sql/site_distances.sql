-- The haversine distance between every two located sites that are less than a degree of latitude apart.
SELECT a.site_key, b.site_key AS neighbour_key,
       2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))
           AS distance_km
FROM located_sites a
JOIN located_sites b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1 AND a.site_key <> b.site_key
