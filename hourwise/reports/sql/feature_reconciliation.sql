WITH stored AS (
    SELECT application_id, service_id, project_id, service, metric, ts_hour,
           arg_max(total_windows, updated_at)::BIGINT AS stored_windows,
           arg_max(total_requests, updated_at) AS stored_requests
    FROM stored_features WHERE metric IN ('success_rate', 'latency') GROUP BY ALL
), source AS (
    SELECT application_id, service_id, project_id, service, metric, ts_hour,
           count(*) AS source_windows, coalesce(sum(total_count), 0)::BIGINT AS source_requests
    FROM ${rated_windows} GROUP BY ALL
)
SELECT application_id, service_id, project_id, service, metric, ts_hour,
       stored_windows, source_windows, stored_requests, source_requests,
       CASE WHEN stored_windows IS NULL THEN 'missing' WHEN source_windows IS NULL THEN 'orphan'
            WHEN stored_windows <> source_windows THEN 'windows_differ'
            WHEN stored_requests <> source_requests THEN 'requests_differ' ELSE 'match' END AS status
FROM stored FULL JOIN source USING (application_id, service_id, project_id, service, metric, ts_hour)
WHERE ts_hour BETWEEN ${earliest_source_hour} AND (SELECT max(ts_hour) FROM stored_features)
