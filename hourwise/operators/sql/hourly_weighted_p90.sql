SELECT application_id, service_id, project_id, service, metric, ts_hour, p90_latency FROM ${project_metric_rows}
WHERE metric = 'latency'
