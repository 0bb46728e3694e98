SELECT unnest(['studies', 'sponsors', 'conditions', 'interventions', 'sites',
               'study_sponsors', 'study_conditions', 'study_interventions', 'study_sites']) AS table_name
