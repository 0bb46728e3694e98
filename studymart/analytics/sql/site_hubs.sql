WITH RECURSIVE steps AS MATERIALIZED (
    SELECT * FROM site_distances WHERE distance_km <= 10
), reached(origin, site_key) AS (
    SELECT site_key, site_key FROM located_sites
    UNION
    SELECT origin, neighbour_key FROM reached JOIN steps USING (site_key) WHERE neighbour_key > origin
), members AS (
    SELECT site_key, min(origin) AS hub_key FROM reached GROUP BY site_key
)
SELECT site_key, hub_key, hub_sites, hub_studies
FROM members
JOIN (SELECT hub_key, count(DISTINCT site_key) AS hub_sites, count(DISTINCT study_key) AS hub_studies
      FROM members LEFT JOIN latest_study_sites USING (site_key)
      GROUP BY hub_key) USING (hub_key)
