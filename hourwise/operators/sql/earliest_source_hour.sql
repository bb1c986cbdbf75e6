SELECT min(date_trunc('hour', ts)) AS earliest_source_hour FROM metrics_5m
