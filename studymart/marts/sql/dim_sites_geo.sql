SELECT * RENAME (state AS site_state) FROM latest_sites
