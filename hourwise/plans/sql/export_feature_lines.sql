-- Without line, whose spelling is free.
WITH faults AS (
    SELECT *,
           CASE WHEN success_rate_avg IS NULL THEN 'success_rate_avg' WHEN slo_target IS NULL THEN 'slo_target'
                WHEN total_requests IS NULL THEN 'total_requests' END AS null_column,
           CASE WHEN application_id NOT BETWEEN 0 AND 4294967295 THEN 'application_id'
                WHEN service_id < 0 THEN 'service_id' WHEN total_windows > 65535 THEN 'total_windows'
                WHEN total_requests < 0 THEN 'total_requests'
                WHEN response_breach_count < 0 THEN 'response_breach_count' END AS range_column
    FROM ${hourly_features}
)
SELECT application_id, service_id, project_id, service, metric, ts_hour,
       CASE WHEN null_column IS NOT NULL THEN 'null_value' WHEN range_column IS NOT NULL THEN 'out_of_range'
            ELSE 'exported' END AS verdict,
       coalesce(null_column, range_column) AS fault_column
FROM faults
