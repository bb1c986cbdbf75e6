SELECT * EXCLUDE (updated_at) FROM (
    SELECT * FROM stored_features
    UNION ALL BY NAME
    SELECT *, (date_diff('hour', TIMESTAMP '2025-02-24 06:00:00', ts_hour) // 24 + 1)::INT AS chunk
    FROM ${hourly_features}
    WHERE ts_hour >= TIMESTAMP '2025-02-24 06:00:00' AND ts_hour < TIMESTAMP '2025-03-01 11:00:00'
)
QUALIFY row_number() OVER (
    PARTITION BY application_id, service_id, service, metric, ts_hour
    ORDER BY chunk NULLS LAST, updated_at DESC, project_id DESC
) = 1
