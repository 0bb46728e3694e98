SELECT * FROM latest_conditions
