SELECT application_id, service_id, project_id, service, metric, ts_hour, strftime(ts_hour, '%Y%m')::INT AS ts_month
FROM stored_features
