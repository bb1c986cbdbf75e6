SELECT * EXCLUDE (line_id, verdict, received_at, payload), line_id, received_at
FROM ${ingest_metrics_feed} JOIN metrics_feed USING (line_id)
WHERE verdict = 'accepted'
QUALIFY row_number() OVER (PARTITION BY application_id, service_id, project_id, service, ts ORDER BY line_id) = 1
