WITH limits AS (
    SELECT ingest_date, nct_id, unnest(['min', 'max']) AS bound,
           regexp_extract_all(unnest([doc.eligibilityModule.minimumAge, doc.eligibilityModule.maximumAge]), '\S+')
               AS words
    FROM first_copies
), converted AS (
    SELECT *, CASE WHEN regexp_full_match(words[1], '[+-]?\d+') THEN try_cast(words[1] AS INTEGER) END AS number,
           CASE regexp_replace(lower(words[2]), 's$', '')
                WHEN 'month' THEN floor(number / 12) WHEN 'week' THEN floor(number / 52)
                WHEN 'day' THEN floor(number / 365) WHEN 'hour' THEN number * 0 WHEN 'minute' THEN number * 0
                ELSE number END::INTEGER AS years
    FROM limits
), paired AS (
    SELECT ingest_date, nct_id,
           min(years) FILTER (bound = 'min') AS min_years, min(years) FILTER (bound = 'max') AS max_years,
           min(number) FILTER (bound = 'min') AS min_number, min(number) FILTER (bound = 'max') AS max_number
    FROM converted
    GROUP BY ALL
)
SELECT ingest_date, nct_id, min_years, max_years,
       CASE WHEN min_years >= 65 THEN 'Seniors' WHEN min_years >= 18 THEN 'Adults'
            WHEN max_years < 18 THEN 'Pediatric' ELSE 'All Ages' END AS age_group,
       CASE WHEN min_number >= 65 THEN 'Seniors' WHEN min_number >= 18 THEN 'Adults'
            WHEN max_number < 18 THEN 'Pediatric' ELSE 'All Ages' END AS unitless_age_group
FROM paired
