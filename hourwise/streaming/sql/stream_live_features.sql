SELECT * FROM ${project_metric_rows}
JOIN (
    SELECT application_id, service_id, project_id, service, date_trunc('hour', ts) AS ts_hour,
           max(ingested_at) AS last_ingested_at
    FROM metrics_5m GROUP BY ALL
) USING (application_id, service_id, project_id, service, ts_hour)
