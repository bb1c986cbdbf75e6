SELECT application_id, service_id, project_id, service, metric, ts, ts_hour, rate, target,
       target - rate AS shortfall, total_count
FROM ${rated_windows}
WHERE is_bad
