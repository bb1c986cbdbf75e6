WITH signals AS (
    SELECT * FROM (
        SELECT application_id, service_id, service, ts_hour,
               unnest(['avg_latency', 'total_requests']) AS signal, unnest([avg_latency, total_requests]) AS value
        FROM ${latest_version_rows} WHERE metric = 'latency'
    )
    WHERE value IS NOT NULL
), compared AS (
    SELECT application_id, service_id, service, now.ts_hour, signal, now.value,
           count(*)::INT AS samples, median(past.value) AS baseline, mad(past.value) AS spread
    FROM signals now JOIN signals past USING (application_id, service_id, service, signal)
    WHERE hour(past.ts_hour) = hour(now.ts_hour) AND now.ts_hour::DATE - past.ts_hour::DATE BETWEEN 1 AND 14
    GROUP BY ALL
)
SELECT *, (value - baseline) / (1.4826 * spread) AS score
FROM compared
WHERE samples >= 7 AND spread > 0 AND round(abs(score), 6) > 3.5
