WITH kept AS (
    SELECT * FROM ${latest_version_rows} WHERE metric IN ('success_rate', 'latency')
), hours AS (
    SELECT application_id, service_id, service,
           unnest(generate_series(min(ts_hour), max(ts_hour), INTERVAL 1 HOUR)) AS ts_hour
    FROM kept GROUP BY application_id, service_id, service
), wide AS (
    SELECT application_id, service_id, service, ts_hour, coalesce(s.metric, l.metric) IS NOT NULL AS observed,
           s.success_rate_avg AS success_rate, s.breach_ratio AS success_breach_ratio,
           l.success_rate_avg AS response_rate, l.breach_ratio AS latency_breach_ratio, l.avg_latency,
           coalesce(s.total_requests, l.total_requests, 0) AS total_requests,
           last_value(s.slo_target IGNORE NULLS) OVER up_to AS success_target,
           last_value(l.avg_latency IGNORE NULLS) OVER up_to AS latency_before,
           last_value(l.avg_latency IGNORE NULLS) OVER down_to AS latency_after,
           epoch(ts_hour - max(l.ts_hour) FILTER (l.avg_latency IS NOT NULL) OVER up_to) AS since,
           epoch(min(l.ts_hour) FILTER (l.avg_latency IS NOT NULL) OVER down_to - ts_hour) AS until
    FROM hours
    LEFT JOIN (FROM kept WHERE metric = 'success_rate') s USING (application_id, service_id, service, ts_hour)
    LEFT JOIN (FROM kept WHERE metric = 'latency') l USING (application_id, service_id, service, ts_hour)
    WINDOW up_to AS (PARTITION BY application_id, service_id, service ORDER BY ts_hour),
           down_to AS (PARTITION BY application_id, service_id, service ORDER BY ts_hour DESC)
)
SELECT * EXCLUDE (latency_before, latency_after, since, until),
       coalesce(avg_latency, (latency_before * until + latency_after * since) / (since + until)) AS latency_filled
FROM wide
