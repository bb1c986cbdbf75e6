WITH days AS (
    SELECT application_id, service_id, service, metric, hour(ts_hour)::SMALLINT AS hour, ts_hour::DATE AS day,
           breach_ratio >= 0.5 AS is_poor
    FROM ${latest_version_rows}
), runs AS (
    SELECT *, day - (row_number() OVER (
                  PARTITION BY application_id, service_id, service, metric, hour, is_poor ORDER BY day
              ))::INT AS run
    FROM days
), streaks AS (
    SELECT application_id, service_id, service, metric, hour, is_poor, run, count(*) AS length FROM runs GROUP BY ALL
), hours AS (
    SELECT application_id, service_id, service, metric, hour, sum(length)::BIGINT AS days_seen,
           (sum(length) FILTER (is_poor))::BIGINT AS poor_days, max(length) FILTER (is_poor) AS longest_streak
    FROM streaks GROUP BY ALL
)
SELECT *, (
    SELECT avg(is_poor::INT) FROM days d
    WHERE d.application_id = h.application_id AND d.service_id = h.service_id AND d.service = h.service
      AND d.metric = h.metric AND d.hour <> h.hour
) AS other_hours_poor_share
FROM hours h
WHERE days_seen >= 7 AND poor_days >= days_seen / 2
