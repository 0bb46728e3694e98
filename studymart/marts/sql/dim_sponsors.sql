SELECT * FROM latest_sponsors
