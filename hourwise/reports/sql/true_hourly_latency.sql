WITH timed AS (
    SELECT *, quantile_cont(response_time, 0.9) OVER (
                  PARTITION BY application_id, service_id, time_bucket(INTERVAL 5 MINUTE, ts)
              ) AS window_p90
    FROM (SELECT DISTINCT * FROM request_log WHERE response_time IS NOT NULL)
)
SELECT application_id, service_id, date_trunc('hour', ts) AS ts_hour, count(*) AS requests,
       quantile_cont(response_time, 0.5) AS p50, quantile_cont(response_time, 0.9) AS p90,
       quantile_cont(response_time, 0.99) AS p99,
       avg(window_p90) AS weighted_p90, weighted_p90 / nullif(p90, 0) AS p90_ratio
FROM timed
GROUP BY application_id, service_id, ts_hour
