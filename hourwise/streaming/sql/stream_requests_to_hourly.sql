WITH slots AS (
    SELECT application_id, service_id, time_bucket(INTERVAL 5 MINUTE, ts) AS slot, count(*) AS requests,
           count(*) FILTER (status_code < 500) AS successes
    FROM (SELECT DISTINCT * FROM request_log)
    WHERE ts < (SELECT date_trunc('hour', max(ts)) FROM request_log)
    GROUP BY ALL
)
SELECT application_id, service_id, date_trunc('hour', slot) AS ts_hour, count(*)::INT AS total_windows,
       sum(requests)::BIGINT AS total_requests, sum(requests - successes)::BIGINT AS failed_requests,
       avg(100 * successes / requests) AS success_rate_avg, min(100 * successes / requests) AS success_rate_min,
       max(requests) AS peak_window_requests
FROM slots
GROUP BY application_id, service_id, ts_hour
