-- Each row of metrics_5m once per metric, with that metric's rate and target.
SELECT *, coalesce(rate < target, false) AS is_bad,
       date_trunc('hour', ts) AS ts_hour, time_bucket(INTERVAL 5 MINUTE, ts) AS slot
FROM (
    SELECT *, 'success_rate' AS metric, success_rate AS rate, success_target AS target FROM metrics_5m
    UNION ALL
    SELECT *, 'latency', response_success_rate, response_target_percent FROM metrics_5m
)
