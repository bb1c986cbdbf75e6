SELECT *, date_diff('second', last_seen_at, resumed_at) AS silent_seconds
FROM (
    SELECT application_id, service_id, ingested_at AS last_seen_at,
           lead(ingested_at) OVER (PARTITION BY application_id, service_id ORDER BY ingested_at) AS resumed_at
    FROM metrics_5m
)
WHERE coalesce(resumed_at, (SELECT max(ingested_at) FROM metrics_5m)) > last_seen_at + INTERVAL 30 MINUTE
