SELECT application_id, service_id, project_id, service, metric, ts_hour, slo_target FROM ${project_metric_rows}
