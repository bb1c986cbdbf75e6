WITH compared AS (
    SELECT w.*, if(metric = 'latency', s.response_target_percent, s.success_target) AS configured,
           coalesce(rate < coalesce(configured, target), false) AS is_bad_as_configured
    FROM ${rated_windows} w ASOF LEFT JOIN ${settings} s ON w.service_id = s.service_id AND ts >= valid_from
)
SELECT application_id, service_id, metric, ts::DATE AS day, count(*) AS total_windows,
       count(*) FILTER (configured IS NULL) AS unconfigured_windows,
       count(*) FILTER (configured <> target) AS mismatched_windows,
       count(*) FILTER (is_bad) AS bad_as_reported,
       count(*) FILTER (is_bad_as_configured) AS bad_as_configured,
       count(*) FILTER (is_bad <> is_bad_as_configured) AS verdicts_changed
FROM compared
GROUP BY application_id, service_id, metric, day
