SELECT application_id, service_id, project_id, service, metric, ts_hour, success_rate_avg FROM ${project_metric_rows}
