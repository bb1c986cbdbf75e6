SELECT application_id, service_id, project_id, service, metric, ts_hour, avg_latency FROM ${project_metric_rows}
WHERE metric = 'latency'
