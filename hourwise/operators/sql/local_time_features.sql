-- Asia/Kolkata is 330 minutes ahead of UTC all year.
WITH periods AS (
    SELECT *, date_trunc('hour', ts + INTERVAL 330 MINUTE) AS period FROM ${rated_windows}
    QUALIFY period < max(period) OVER ()
)
SELECT application_id, service_id, project_id, service, metric,
       m.ts_hour - INTERVAL 330 MINUTE AS ts_hour, m.ts_hour AS local_hour,
       * EXCLUDE (application_id, service_id, project_id, service, metric, ts_hour)
FROM ${period_measures} m
