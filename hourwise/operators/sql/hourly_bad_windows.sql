SELECT application_id, service_id, project_id, service, metric, ts_hour, bad_windows FROM ${project_metric_rows}
