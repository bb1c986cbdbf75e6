SELECT * FROM metrics_5m WHERE date_trunc('hour', ts) <= ${latest_safe_hour}
