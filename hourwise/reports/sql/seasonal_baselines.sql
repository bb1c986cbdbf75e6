SELECT application_id, service_id, service, metric, day_of_week, hour, count(*) AS samples,
       median(success_rate_p25) AS rate_low, median(success_rate_p50) AS rate_mid,
       median(success_rate_p75) AS rate_high,
       median(total_requests) AS median_requests, median(avg_latency) AS median_latency,
       sum(bad_windows) / nullif(sum(total_windows), 0) AS breach_ratio
FROM ${latest_version_rows}
GROUP BY application_id, service_id, service, metric, day_of_week, hour
