SELECT ['application', 'project', 'fleet'][1 + grouping(project_id) + grouping(application_id)] AS level,
       project_id, application_id, ts_hour,
       count(DISTINCT sender) AS services, count(DISTINCT sender) FILTER (is_bad) AS breaching_services,
       count(*) AS total_windows, count(*) FILTER (is_bad) AS bad_windows,
       coalesce(sum(total_count), 0)::BIGINT AS total_requests,
       avg(rate) AS mean_rate,
       sum(rate * total_count) FILTER (total_count > 0)
           / sum(total_count) FILTER (total_count > 0 AND rate IS NOT NULL) AS weighted_rate,
       sum(sum_response_time) FILTER (total_count > 0)
           / sum(total_count) FILTER (total_count > 0 AND sum_response_time IS NOT NULL) AS avg_latency
FROM (SELECT *, [application_id, service_id] AS sender FROM ${rated_windows})
WHERE metric = 'success_rate' AND ts_hour <= ${latest_safe_hour}
GROUP BY ts_hour, ROLLUP (project_id, application_id)
