SELECT * FROM stored_features
QUALIFY row_number() OVER (
    PARTITION BY application_id, service_id, service, metric, ts_hour ORDER BY updated_at DESC, project_id DESC
) = 1
