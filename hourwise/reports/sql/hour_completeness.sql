WITH hours AS (
    SELECT unnest(generate_series(min(ts_hour), max(ts_hour), INTERVAL 1 HOUR)) AS ts_hour FROM stored_features
), held AS (
    SELECT ts_hour, list(DISTINCT metric) AS names
    FROM stored_features GROUP BY ts_hour, application_id, service_id, service
), counted AS (
    SELECT ts_hour, len(list_distinct(flatten(list(coalesce(names, [])))))::INT AS metrics, count(names) AS services,
           count(*) FILTER (NOT list_has_all(names, ['success_rate', 'latency'])) AS partial_services
    FROM hours LEFT JOIN held USING (ts_hour) GROUP BY ts_hour
)
SELECT ts_hour, metrics, metrics = 2 AS complete,
       coalesce(ts_hour = ${last_complete_hour}, false) AS is_cursor,
       coalesce(metrics <> 2 AND ts_hour < ${last_complete_hour}, false) AS is_hole,
       services, partial_services
FROM counted
