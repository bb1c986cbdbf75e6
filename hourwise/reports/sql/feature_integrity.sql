SELECT ts_hour::DATE AS day, metric, count(*) AS feature_rows,
       count(*) FILTER (total_windows < 12) AS part_filled,
       count(*) FILTER (total_windows > 12) AS overfilled,
       count(*) FILTER (
           bad_windows < 0 OR bad_windows > total_windows
           OR abs(bad_windows / nullif(total_windows, 0) - breach_ratio) > 0.0001
       ) AS wrong_ratio,
       count(*) FILTER (
           least(success_rate_avg, success_rate_p25, success_rate_p50, success_rate_p75, success_rate_p95) < 0
           OR greatest(success_rate_avg, success_rate_p25, success_rate_p50, success_rate_p75, success_rate_p95) > 100
       ) AS rate_out_of_range,
       count(*) FILTER (
           success_rate_p25 > success_rate_p50 OR success_rate_p50 > success_rate_p75
           OR success_rate_p75 > success_rate_p95
       ) AS unordered_quantiles,
       count(*) FILTER (day_of_week <> isodow(ts_hour) OR hour <> hour(ts_hour)) AS wrong_calendar,
       count(*) FILTER (metric <> 'latency' AND coalesce(response_breach_count, avg_latency, p90_latency) IS NOT NULL)
           AS stray_latency
FROM ${latest_version_rows}
GROUP BY day, metric
