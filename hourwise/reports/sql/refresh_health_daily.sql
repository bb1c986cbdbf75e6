WITH days AS (
    SELECT unnest(generate_series(min(started_at)::DATE, max(started_at)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM rollup_runs
), first_writes AS (
    SELECT ts_hour, min(updated_at) AS written FROM stored_features
    GROUP BY application_id, service_id, service, metric, ts_hour
)
SELECT day, count(run_id) AS runs, count(*) FILTER (status = 'success') AS successes,
       count(*) FILTER (batch_mode = 1) AS catch_ups,
       coalesce(sum(total_hours_processed), 0)::BIGINT AS hours_processed,
       max(duration_seconds) AS longest_seconds, (24 - count(DISTINCT hour(started_at)))::INT AS hours_without_run,
       (SELECT count(*) FROM first_writes WHERE ts_hour::DATE = day) AS features,
       (SELECT count(*) FROM first_writes WHERE ts_hour::DATE = day AND written < ts_hour + INTERVAL 2 HOUR)
           AS features_on_time
FROM days LEFT JOIN rollup_runs ON started_at::DATE = day
GROUP BY day
