WITH mentions AS (
    SELECT 'sponsor' AS entity, sponsor_key AS entity_key, [sponsor_name] AS identity, [sponsor_class] AS details,
           []::DOUBLE[] AS point, ingest_date, page_no, row_in_page, list_position
    FROM mentioned_sponsors
    UNION
    SELECT 'intervention', intervention_key, [element.type, element.name], [element.description], [],
           ingest_date, page_no, row_in_page, list_position
    FROM mentioned_interventions
    UNION
    SELECT 'site', site_key, [element.facility, element.city, element.country], [element.state, element.zip],
           [element.geoPoint.lat, element.geoPoint.lon], ingest_date, page_no, row_in_page, list_position
    FROM mentioned_sites
)
SELECT entity, entity_key, count(*) AS mentions, count(DISTINCT (identity, details, point)) AS variants,
       count(DISTINCT identity) AS identities
FROM mentions
GROUP BY ALL
HAVING variants > 1
