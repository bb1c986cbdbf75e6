SELECT application_id, service_id, disposition, count(*) AS source_rows,
       count(DISTINCT date_trunc('hour', ts)) AS hours, coalesce(sum(total_count), 0)::BIGINT AS requests,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT *, CASE WHEN date_trunc('hour', ts) > ${latest_safe_hour} THEN 'in_flight'
                   WHEN date_trunc('hour', ts) <= ${last_complete_hour} THEN 'behind_cursor'
                   ELSE 'pending' END AS disposition
    FROM metrics_5m
)
GROUP BY application_id, service_id, disposition
