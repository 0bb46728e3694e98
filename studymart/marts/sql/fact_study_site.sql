SELECT * FROM latest_study_sites
