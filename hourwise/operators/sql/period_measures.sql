-- The rollup of `periods`, which the enclosing statement defines as rated windows with a `period`.
SELECT application_id, service_id, project_id, service, metric, period AS ts_hour,
       avg(rate) AS success_rate_avg,
       quantile_cont(rate, 0.5) AS success_rate_p50,
       quantile_cont(rate, 0.95) AS success_rate_p95,
       count(*)::INT AS total_windows,
       (count(*) FILTER (is_bad))::INT AS bad_windows,
       count(*) FILTER (is_bad) / count(*) AS breach_ratio,
       max(target) AS slo_target,
       isodow(period)::SMALLINT AS day_of_week,
       hour(period)::SMALLINT AS hour,
       sum(total_count)::BIGINT AS total_requests,
       (sum(response_breach_count) FILTER (metric = 'latency'))::BIGINT AS response_breach_count,
       sum(sum_response_time) FILTER (metric = 'latency') / nullif(sum(total_count), 0) AS avg_latency,
       sum(p90_latency * total_count) FILTER (metric = 'latency') / nullif(sum(total_count), 0) AS p90_latency,
       quantile_cont(rate, 0.25) AS success_rate_p25,
       quantile_cont(rate, 0.75) AS success_rate_p75
FROM periods
GROUP BY application_id, service_id, project_id, service, metric, period
