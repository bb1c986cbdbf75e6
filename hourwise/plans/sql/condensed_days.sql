-- Expects current_rows: hourly features with one row per key.
SELECT application_id, service_id, service, metric, ts_hour::DATE AS day,
       count(*)::INT AS hours,
       sum(total_windows)::BIGINT AS total_windows,
       sum(bad_windows)::BIGINT AS bad_windows,
       sum(bad_windows) / nullif(sum(total_windows), 0) AS breach_ratio,
       max(slo_target) AS slo_target,
       sum(success_rate_avg * total_windows)
           / nullif(sum(total_windows) FILTER (success_rate_avg IS NOT NULL), 0) AS success_rate_avg,
       sum(total_requests)::BIGINT AS total_requests,
       sum(response_breach_count)::BIGINT AS response_breach_count,
       sum(avg_latency * total_requests)
           / nullif(sum(total_requests) FILTER (avg_latency IS NOT NULL), 0) AS avg_latency,
       sum(p90_latency * total_requests)
           / nullif(sum(total_requests) FILTER (p90_latency IS NOT NULL), 0) AS p90_latency
FROM current_rows
GROUP BY application_id, service_id, service, metric, day
