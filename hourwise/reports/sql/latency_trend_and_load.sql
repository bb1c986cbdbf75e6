WITH numbered AS (
    SELECT *, row_number() OVER (series ORDER BY avg_latency) AS by_latency,
              row_number() OVER (series ORDER BY total_requests) AS by_load
    FROM ${latest_version_rows}
    WHERE metric = 'latency' AND avg_latency IS NOT NULL
    WINDOW series AS (PARTITION BY application_id, service_id, service)
), ranked AS (
    SELECT *, avg(by_latency) OVER (PARTITION BY application_id, service_id, service, avg_latency) AS latency_rank,
              avg(by_load) OVER (PARTITION BY application_id, service_id, service, total_requests) AS load_rank
    FROM numbered
)
SELECT application_id, service_id, service, count(*) AS hours, avg(avg_latency) AS mean_latency,
       regr_slope(avg_latency, epoch(ts_hour) / 86400) AS slope_per_day,
       nullif(corr(avg_latency, total_requests), 'NaN') AS load_correlation,
       nullif(corr(latency_rank, load_rank), 'NaN') AS load_rank_correlation
FROM ranked
GROUP BY application_id, service_id, service
HAVING count(*) >= 24
