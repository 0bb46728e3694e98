SELECT * FROM latest_study_conditions
