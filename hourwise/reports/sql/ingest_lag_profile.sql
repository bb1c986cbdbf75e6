SELECT application_id, ts::DATE AS day, count(*) AS source_rows,
       quantile_cont(lag, 0.5) AS lag_p50, quantile_cont(lag, 0.95) AS lag_p95, quantile_cont(lag, 0.99) AS lag_p99,
       max(lag) AS lag_max, count(*) FILTER (lag < 0) AS early_rows,
       count(*) FILTER (ingested_at > hour_end + INTERVAL 25 MINUTE) AS missed_after_25m,
       count(*) FILTER (ingested_at > hour_end + INTERVAL 85 MINUTE) AS missed_after_85m,
       count(*) FILTER (ingested_at > hour_end + INTERVAL 24 HOUR) AS missed_after_24h
FROM (
    SELECT *, epoch(ingested_at) - epoch(ts) - 300 AS lag, date_trunc('hour', ts) + INTERVAL 1 HOUR AS hour_end
    FROM metrics_5m
)
GROUP BY application_id, day
