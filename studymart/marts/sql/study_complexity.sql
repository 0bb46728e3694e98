SELECT *, (num_sites + num_interventions + num_collaborators) / 3 AS complexity_score
FROM (SELECT study_key,
             (SELECT count(*) FROM latest_study_sites WHERE study_key = s.study_key) AS num_sites,
             (SELECT count(*) FROM latest_study_interventions WHERE study_key = s.study_key) AS num_interventions,
             (SELECT count(*) FROM latest_study_sponsors WHERE study_key = s.study_key AND is_collaborator)
                 AS num_collaborators,
             (SELECT count(DISTINCT country) FROM latest_study_sites JOIN latest_sites USING (site_key)
              WHERE study_key = s.study_key AND country <> '') AS country_count
      FROM latest_studies s)
