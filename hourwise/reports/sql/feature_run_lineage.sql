SELECT updated_at, metric,
       (SELECT run_id FROM rollup_runs WHERE status = 'success' AND updated_at BETWEEN started_at AND finished_at
        ORDER BY started_at DESC, run_id LIMIT 1) AS run_id,
       count(*) AS feature_rows, count(DISTINCT (application_id, service_id)) AS services,
       min(ts_hour) AS first_hour, max(ts_hour) AS last_hour,
       date_diff('second', min(ts_hour), updated_at) - 3600 AS longest_delay_seconds
FROM (SELECT DISTINCT * FROM stored_features)
GROUP BY updated_at, metric
