SELECT application_id, service_id, service, metric, ts_hour,
       (count(*) OVER one_day)::INT AS hours_24h,
       (sum(total_requests) OVER one_day)::BIGINT AS requests_24h,
       (sum(total_requests) OVER one_week)::BIGINT AS requests_7d,
       sum(bad_windows) OVER one_day / nullif(sum(total_windows) OVER one_day, 0) AS breach_ratio_24h,
       sum(bad_windows) OVER one_week / nullif(sum(total_windows) OVER one_week, 0) AS breach_ratio_7d,
       min(success_rate_avg) OVER one_day AS lowest_rate_24h,
       max(success_rate_avg) OVER (series RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
           AS rate_lag_1h,
       max(success_rate_avg) OVER (series RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 24 HOUR PRECEDING)
           AS rate_lag_24h,
       max(success_rate_avg) OVER (series RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 168 HOUR PRECEDING)
           AS rate_lag_168h,
       date_diff('hour', max(ts_hour) FILTER (bad_windows > 0) OVER series, ts_hour) AS hours_since_breach
FROM ${latest_version_rows}
WINDOW series AS (PARTITION BY application_id, service_id, service, metric ORDER BY ts_hour),
       one_day AS (series RANGE INTERVAL 23 HOUR PRECEDING),
       one_week AS (series RANGE INTERVAL 167 HOUR PRECEDING)
