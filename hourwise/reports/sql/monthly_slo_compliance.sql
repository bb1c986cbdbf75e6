SELECT *, round(attained_rate, 6) >= slo_target AS met
FROM (
    SELECT application_id, service_id, metric, strftime(ts_hour, '%Y%m')::INT AS ts_month,
           count(DISTINCT ts_hour) AS hours, count(DISTINCT ts_hour) FILTER (bad_windows > 0) AS breached_hours,
           sum(total_windows)::BIGINT AS total_windows, sum(bad_windows)::BIGINT AS bad_windows,
           sum(total_requests)::BIGINT AS total_requests,
           1 - sum(bad_windows) / nullif(sum(total_windows), 0) AS good_window_share,
           sum(success_rate_avg * total_requests) / nullif(sum(total_requests), 0) AS attained_rate,
           max(slo_target) AS slo_target
    FROM ${latest_version_rows}
    GROUP BY application_id, service_id, metric, ts_month
)
