WITH weeks AS (
    SELECT application_id, metric, date_trunc('week', ts_hour)::DATE AS week_start, service_id,
           sum(bad_windows)::BIGINT AS bad_windows, sum(total_windows)::BIGINT AS total_windows,
           sum(total_requests)::BIGINT AS total_requests
    FROM ${latest_version_rows} GROUP BY ALL
)
SELECT application_id, metric, week_start,
       (row_number() OVER (peers ORDER BY bad_windows DESC, total_requests DESC, service_id))::INT AS place,
       service_id, bad_windows, total_windows, total_requests, bad_windows / sum(bad_windows) OVER peers AS share_of_bad
FROM weeks
WHERE bad_windows > 0
WINDOW peers AS (PARTITION BY application_id, metric, week_start)
QUALIFY place <= 3
