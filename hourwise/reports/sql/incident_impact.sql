WITH covered AS (
    SELECT incident_id, m.*, success_rate < success_target OR response_success_rate < response_target_percent AS is_bad
    FROM incidents i JOIN metrics_5m m ON i.application_id = m.application_id
    WHERE (i.service_id IS NULL OR i.service_id = m.service_id)
      AND ts + INTERVAL 5 MINUTE > opened_at AND (closed_at IS NULL OR (ts < closed_at AND opened_at < closed_at))
)
SELECT incident_id, count(ts) AS windows, count(DISTINCT covered.service_id) AS services,
       count(*) FILTER (is_bad) AS bad_windows,
       coalesce(sum(total_count), 0)::BIGINT AS requests,
       coalesce(sum(response_breach_count), 0)::BIGINT AS slow_requests,
       min(success_rate) AS lowest_success_rate, min(ts) FILTER (is_bad) AS first_bad_ts
FROM incidents LEFT JOIN covered USING (incident_id)
GROUP BY incident_id
