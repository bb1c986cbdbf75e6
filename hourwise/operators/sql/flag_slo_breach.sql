SELECT application_id, service_id, project_id, service, ts, metric, is_bad FROM ${rated_windows}
