SELECT * FROM latest_interventions
