SELECT ts_hour, metric,
       count(*) FILTER (now.written_now AND earlier.updated_at IS NOT NULL) AS keys_replaced,
       count(*) FILTER (earlier.updated_at IS NULL) AS keys_added,
       count(*) FILTER (NOT now.written_now) AS keys_left,
       sum(now.total_windows)::BIGINT AS total_windows,
       sum(now.bad_windows)::BIGINT AS bad_windows,
       coalesce(sum(now.total_requests), 0)::BIGINT AS total_requests
FROM ${incremental_rollup} now
LEFT JOIN ${latest_version_rows} earlier USING (application_id, service_id, service, metric, ts_hour)
WHERE ts_hour IN (SELECT ts_hour FROM stored_features) AND coalesce(ts_hour > ${last_complete_hour}, true)
GROUP BY ts_hour, metric
