SELECT max(date_trunc('hour', ts)) - INTERVAL 1 HOUR AS latest_safe_hour FROM metrics_5m
