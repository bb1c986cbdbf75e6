SELECT * FROM metrics_5m WHERE coalesce(date_trunc('hour', ts) > ${last_complete_hour}, true)
