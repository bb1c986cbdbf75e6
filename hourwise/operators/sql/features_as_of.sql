SELECT * FROM (
    SELECT *, max(updated_at) OVER (PARTITION BY application_id, service_id, project_id, service, metric, ts_hour)
              > TIMESTAMP '2025-02-20 12:00:00' AS revised_later
    FROM stored_features
)
WHERE updated_at <= TIMESTAMP '2025-02-20 12:00:00'
QUALIFY row_number() OVER (
    PARTITION BY application_id, service_id, project_id, service, metric, ts_hour ORDER BY updated_at DESC
) = 1
