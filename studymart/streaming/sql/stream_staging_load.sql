SELECT ingest_date, study_key, doc.statusModule.overallStatus AS overall_status,
       (SELECT count(DISTINCT study_sponsor_key) FROM mentioned_sponsors
        WHERE ingest_date = d.ingest_date AND study_key = d.study_key AND has_named_lead) AS num_sponsors,
       (SELECT count(DISTINCT condition_key) FROM mentioned_conditions
        WHERE ingest_date = d.ingest_date AND study_key = d.study_key) AS num_conditions,
       (SELECT count(DISTINCT intervention_key) FROM mentioned_interventions
        WHERE ingest_date = d.ingest_date AND study_key = d.study_key) AS num_interventions,
       (SELECT count(DISTINCT site_key) FROM mentioned_sites
        WHERE ingest_date = d.ingest_date AND study_key = d.study_key) AS num_sites
FROM first_copies d
