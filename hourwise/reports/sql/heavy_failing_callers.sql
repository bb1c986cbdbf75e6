SELECT application_id, caller_id, count(DISTINCT request_id) AS failures,
       (sum(count(DISTINCT request_id)) OVER (PARTITION BY application_id))::BIGINT AS application_failures
FROM request_log
WHERE caller_id IS NOT NULL AND (status_code IS NULL OR status_code >= 500)
GROUP BY application_id, caller_id
QUALIFY application_failures >= 20 AND failures * 20 >= application_failures
