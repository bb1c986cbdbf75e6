WITH hours AS ${latest_version_rows}, weeks AS (
    SELECT application_id, service_id, service, metric, date_trunc('week', later.ts_hour)::DATE AS week_start,
           count(*) AS hours_compared,
           sum(later.total_requests)::BIGINT AS requests, sum(earlier.total_requests)::BIGINT AS previous_requests,
           sum(later.total_requests) / nullif(sum(earlier.total_requests), 0) AS request_ratio,
           sum(later.bad_windows) / nullif(sum(later.total_windows), 0) AS breach_ratio,
           sum(earlier.bad_windows) / nullif(sum(earlier.total_windows), 0) AS previous_breach_ratio
    FROM hours later JOIN hours earlier USING (application_id, service_id, service, metric)
    WHERE later.ts_hour = earlier.ts_hour + INTERVAL 168 HOUR
    GROUP BY application_id, service_id, service, metric, week_start
)
SELECT *, breach_ratio > previous_breach_ratio AS worse FROM weeks
