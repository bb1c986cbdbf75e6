SELECT application_id, service_id, project_id, service, metric, ts_hour,
       success_rate_p25, success_rate_p50, success_rate_p75, success_rate_p95
FROM ${project_metric_rows}
