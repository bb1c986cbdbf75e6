WITH versions AS (
    SELECT 1 AS stage, * FROM stored_features
    UNION ALL BY NAME
    SELECT unnest([2, 3]) AS stage, * FROM ${refreshed_versions}
    UNION ALL BY NAME
    SELECT 3 AS stage, *, TIMESTAMP '9001-01-01' AS updated_at FROM ${chunked_backfill} WHERE chunk IS NOT NULL
), current_rows AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY stage, application_id, service_id, service, metric, ts_hour
        ORDER BY updated_at DESC, project_id DESC
    ) = 1
)
SELECT stage, (year(ts_hour) * 100 + month(ts_hour))::INT AS ts_month, application_id, metric, count(*) AS current_rows,
       coalesce(sum(total_windows), 0)::BIGINT AS total_windows, coalesce(sum(bad_windows), 0)::BIGINT AS bad_windows,
       coalesce(sum(total_requests), 0)::BIGINT AS total_requests,
       count(DISTINCT ts_hour) AS hours, max(ts_hour) AS last_hour
FROM current_rows
GROUP BY ALL
