WITH RECURSIVE edges AS (
    SELECT DISTINCT a.sponsor_key, b.sponsor_key AS partner
    FROM latest_study_sponsors a JOIN latest_study_sponsors b USING (study_key)
), reached(origin, sponsor_key) AS (
    -- Only a sponsor without a lesser partner can be the least of its network.
    SELECT sponsor_key, sponsor_key FROM edges GROUP BY sponsor_key HAVING min(partner) = sponsor_key
    UNION
    SELECT origin, partner FROM reached JOIN edges USING (sponsor_key) WHERE partner > origin
), members AS (
    SELECT sponsor_key, min(origin) AS network_key FROM reached GROUP BY sponsor_key
)
SELECT sponsor_key, network_key, network_sponsors, network_studies
FROM members
JOIN (SELECT network_key, count(DISTINCT sponsor_key) AS network_sponsors, count(DISTINCT study_key) AS network_studies
      FROM members JOIN latest_study_sponsors USING (sponsor_key)
      GROUP BY network_key) USING (network_key)
