SELECT application_id, service_id, project_id, service, ts, date_trunc('hour', ts) AS ts_hour FROM metrics_5m
