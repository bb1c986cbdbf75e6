WITH runs AS (
    SELECT *, slot - to_minutes(5 * dense_rank() OVER (PARTITION BY application_id, service_id, metric ORDER BY slot))
              AS run
    FROM ${rated_windows} WHERE is_bad
), episodes AS (
    SELECT application_id, service_id, metric, min(slot) AS started_at, max(slot) + INTERVAL 5 MINUTE AS ended_at,
           count(DISTINCT slot) * 5 AS minutes, min(rate) AS worst_rate
    FROM runs GROUP BY application_id, service_id, metric, run
)
SELECT *, date_diff(
    'minute', lag(ended_at) OVER (PARTITION BY application_id, service_id, metric ORDER BY started_at), started_at
) AS minutes_since_previous
FROM episodes
