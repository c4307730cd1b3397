SELECT * EXCLUDE (alerted_at) FROM {{alerted_drops}}
