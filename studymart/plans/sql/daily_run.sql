WITH new AS (
    SELECT *, left(md5(nct_id), 16) AS study_key, ingest_date::TIMESTAMP AS etl_created_at,
           section ->> '$.sponsorCollaboratorsModule.leadSponsor.name' AS lead_name
    FROM fetched_elements
    WHERE outcome = 'accepted'
), mentions AS (
    SELECT 'fact_study_sponsor' AS model, study_key, etl_created_at, lead_name AS identity, 'lead' AS role
    FROM new WHERE lead_name <> ''
    UNION ALL
    SELECT 'fact_study_sponsor', study_key, etl_created_at, name, 'collab'
    FROM new, unnest(section ->> '$.sponsorCollaboratorsModule.collaborators[*].name') AS _(name)
    WHERE lead_name <> '' AND name <> ''
    UNION ALL
    SELECT 'fact_study_condition', study_key, etl_created_at, name, NULL
    FROM new, unnest(section ->> '$.conditionsModule.conditions[*]') AS _(name) WHERE name <> ''
    UNION ALL
    SELECT 'fact_study_intervention', study_key, etl_created_at, concat_ws('|', e ->> 'type', e ->> 'name'), NULL
    FROM new, unnest(section -> '$.armsInterventionsModule.interventions[*]') AS _(e) WHERE (e ->> 'name') <> ''
    UNION ALL
    SELECT 'fact_study_site', study_key, etl_created_at,
           concat_ws('|', e ->> 'facility', e ->> 'city', e ->> 'country'), NULL
    FROM new, unnest(section -> '$.contactsLocationsModule.locations[*]') AS _(e)
    WHERE (e ->> 'facility') <> '' OR (e ->> 'city') <> ''
), links AS (
    SELECT * FROM (
        SELECT model, link_key, study_key, etl_created_at, false AS is_new FROM staged_links
        UNION ALL
        SELECT model, left(md5(concat_ws('|', study_key, left(md5(identity), 16), role)), 16), study_key,
               etl_created_at, true
        FROM mentions)
    QUALIFY row_number() OVER (PARTITION BY model, link_key ORDER BY etl_created_at DESC, is_new DESC) = 1
), studies AS (
    SELECT * FROM (
        SELECT study_key, overall_status, enrollment_count, etl_created_at, NULL AS page_no, NULL AS row_in_page
        FROM stg_studies
        UNION ALL
        SELECT study_key, section ->> '$.statusModule.overallStatus',
               try_cast(section ->> '$.designModule.enrollmentInfo.count' AS BIGINT), etl_created_at, page_no,
               row_in_page
        FROM new)
    QUALIFY row_number() OVER (PARTITION BY study_key ORDER BY etl_created_at DESC, page_no NULLS LAST, row_in_page) = 1
)
SELECT md5(day || '|' || study_key) AS snapshot_key, strftime(day, '%Y%m%d')::INTEGER AS snapshot_date_key,
       study_key, overall_status, enrollment_count,
       count(*) FILTER (model = 'fact_study_sponsor') AS num_sponsors,
       count(*) FILTER (model = 'fact_study_condition') AS num_conditions,
       count(*) FILTER (model = 'fact_study_intervention') AS num_interventions,
       count(*) FILTER (model = 'fact_study_site') AS num_sites,
       (overall_status IN ('RECRUITING', 'ACTIVE_NOT_RECRUITING', 'ENROLLING_BY_INVITATION')) IS TRUE AS is_active
FROM studies LEFT JOIN links USING (study_key) CROSS JOIN (SELECT max(ingest_date) AS day FROM api_pages)
GROUP BY day, study_key, overall_status, enrollment_count
