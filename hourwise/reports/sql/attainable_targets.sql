WITH placed AS (
    SELECT *, rank() OVER (series ORDER BY rate) - 1 AS windows_below, count(*) OVER series AS all_windows,
           sum(total_count) OVER (series ORDER BY rate DESC) AS requests_from_here,
           sum(total_count) OVER series AS all_requests
    FROM ${rated_windows}
    WHERE rate IS NOT NULL AND total_count > 0
    WINDOW series AS (PARTITION BY application_id, service_id, metric)
)
SELECT application_id, service_id, metric, count(*) AS windows,
       max(rate) FILTER (windows_below * 20 <= all_windows) AS window_target,
       max(rate) FILTER ((all_requests - requests_from_here) * 20 <= all_requests) AS request_target,
       first(target ORDER BY ts DESC, target DESC) FILTER (target IS NOT NULL) AS current_target,
       current_target > window_target AS too_strict
FROM placed
GROUP BY application_id, service_id, metric
