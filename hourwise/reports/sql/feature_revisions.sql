WITH versions AS (
    SELECT *, (row_number() OVER (
                  PARTITION BY application_id, service_id, project_id, service, metric, ts_hour ORDER BY updated_at
              ))::INT AS version,
           [success_rate_avg, success_rate_p50, success_rate_p95, total_windows, bad_windows, breach_ratio, slo_target,
            day_of_week, hour, total_requests, response_breach_count, avg_latency, p90_latency,
            success_rate_p25, success_rate_p75] AS content
    FROM (SELECT DISTINCT * FROM stored_features)
)
SELECT application_id, service_id, project_id, service, metric, ts_hour, later.updated_at, later.version,
       earlier.updated_at AS previous_updated_at,
       later.total_windows::BIGINT - earlier.total_windows AS windows_change,
       later.bad_windows::BIGINT - earlier.bad_windows AS bad_windows_change,
       later.total_requests - earlier.total_requests AS requests_change,
       later.content IS DISTINCT FROM earlier.content AS changed
FROM versions later JOIN versions earlier USING (application_id, service_id, project_id, service, metric, ts_hour)
WHERE later.version = earlier.version + 1
