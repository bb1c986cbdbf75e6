SELECT application_id, service_id, project_id, service, metric, ts_hour, total_requests, response_breach_count
FROM ${project_metric_rows}
