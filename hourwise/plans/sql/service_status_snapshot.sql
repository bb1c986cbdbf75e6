SELECT application_id, service_id, metric, project_id, service, ts_hour, success_rate_avg, breach_ratio, slo_target,
       total_requests, avg_latency, updated_at,
       date_diff('hour', ts_hour, max(ts_hour) OVER (PARTITION BY metric)) AS hours_behind
FROM stored_features
QUALIFY row_number() OVER (
    PARTITION BY application_id, service_id, metric
    ORDER BY ts_hour DESC, updated_at DESC, project_id DESC, service DESC
) = 1
