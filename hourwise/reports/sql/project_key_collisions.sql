SELECT application_id, service_id, service, ts_hour, count(DISTINCT project_id)::INT AS projects, kept_project_id,
       count(*) FILTER (project_id = kept_project_id) AS kept_windows,
       coalesce(sum(total_count) FILTER (project_id = kept_project_id), 0)::BIGINT AS kept_requests,
       count(*) FILTER (project_id < kept_project_id) AS lost_windows,
       coalesce(sum(total_count) FILTER (project_id < kept_project_id), 0)::BIGINT AS lost_requests
FROM (
    SELECT *, date_trunc('hour', ts) AS ts_hour,
           max(project_id) OVER (PARTITION BY application_id, service_id, service, date_trunc('hour', ts))
               AS kept_project_id
    FROM metrics_5m
)
GROUP BY application_id, service_id, service, ts_hour, kept_project_id
HAVING projects > 1
