SELECT * EXCLUDE (updated_at) FROM (
    SELECT *, false AS written_now FROM stored_features
    UNION ALL BY NAME
    SELECT *, true AS written_now FROM ${pending_features}
)
QUALIFY row_number() OVER (
    PARTITION BY application_id, service_id, service, metric, ts_hour
    ORDER BY written_now DESC, updated_at DESC, project_id DESC
) = 1
