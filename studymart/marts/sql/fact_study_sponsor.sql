SELECT * FROM latest_study_sponsors
