SELECT * EXCLUDE (latitude, longitude) RENAME (state AS site_state) FROM latest_sites
