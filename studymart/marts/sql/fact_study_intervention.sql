SELECT * FROM latest_study_interventions
