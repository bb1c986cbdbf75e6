WITH once AS (SELECT DISTINCT *, time_bucket(INTERVAL 5 MINUTE, ts) AS slot FROM request_log)
SELECT application_id, once.service_id, project_id, service, slot AS ts,
       100 * count(*) FILTER (status_code < 500) / count(*) AS success_rate,
       success_target,
       if(response_threshold IS NULL, NULL, 100 - 100 * count(*) FILTER (response_time > response_threshold) / count(*))
           AS response_success_rate,
       response_target_percent,
       count(*) AS total_count,
       if(response_threshold IS NULL, NULL, count(*) FILTER (response_time > response_threshold))
           AS response_breach_count,
       sum(response_time) AS sum_response_time,
       quantile_cont(response_time, 0.9) AS p90_latency
FROM once ASOF LEFT JOIN ${settings} s ON once.service_id = s.service_id AND slot >= valid_from
GROUP BY application_id, once.service_id, project_id, service, slot,
         success_target, response_target_percent, response_threshold
