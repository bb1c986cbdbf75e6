SELECT application_id, service_id, project_id, service, metric, ts_hour, breach_ratio FROM ${project_metric_rows}
