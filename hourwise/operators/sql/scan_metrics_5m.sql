SELECT * EXCLUDE (ingested_at) FROM metrics_5m
