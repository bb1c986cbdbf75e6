WITH baselines AS (
    SELECT application_id, service_id, hour(ts_hour) AS hour_of_day, median(p90_latency) AS baseline
    FROM ${latest_version_rows}
    WHERE metric = 'latency'
    GROUP BY application_id, service_id, hour_of_day
    HAVING count(p90_latency) >= 5 AND baseline > 0
)
SELECT application_id, service_id, ts, p90_latency, baseline, p90_latency / baseline AS ratio
FROM metrics_5m JOIN baselines USING (application_id, service_id)
WHERE hour(ts) = hour_of_day AND round(p90_latency / baseline, 6) > 2
