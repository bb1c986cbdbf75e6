WITH days AS (
    SELECT application_id, service_id, ts_hour::DATE AS day, sum(total_requests) AS requests,
           sum(avg_latency * total_requests) / sum(total_requests) AS latency
    FROM ${latest_version_rows} WHERE metric = 'latency' AND total_requests > 0 AND avg_latency > 0
    GROUP BY ALL
), later AS (
    SELECT *, requests / sum(requests) OVER (PARTITION BY application_id, day) AS share FROM days
), earlier AS (
    SELECT application_id, service_id, day + 1 AS day, share AS previous_share, latency AS previous_latency FROM later
), paired AS (
    SELECT application_id, service_id, day, coalesce(share, 0) AS share, coalesce(previous_share, 0) AS previous_share,
           latency, previous_latency
    FROM later FULL JOIN earlier USING (application_id, service_id, day)
), effects AS (
    SELECT *, coalesce(latency - previous_latency, 0) * (share + previous_share) / 2 AS speed,
           (share - previous_share) * coalesce((latency + previous_latency) / 2, latency, previous_latency) AS mix
    FROM paired
    WINDOW application AS (PARTITION BY application_id, day)
    QUALIFY count(latency) OVER application > 0 AND count(previous_latency) OVER application > 0
)
SELECT * EXCLUDE (speed, mix),
       if(abs(speed) < 0.000001, 0, speed) AS speed_effect, if(abs(mix) < 0.000001, 0, mix) AS mix_effect
FROM effects
