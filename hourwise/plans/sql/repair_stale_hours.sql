WITH arrivals AS (
    SELECT application_id, service_id, service, metric, ts_hour, max(ingested_at) AS last_arrival
    FROM ${rated_windows} WHERE ts_hour <= ${last_complete_hour} GROUP BY ALL
), stale AS (
    SELECT application_id, service_id, service, ts_hour,
           CASE WHEN count(updated_at) < 2 THEN 'missing'
                WHEN bool_or(last_arrival > updated_at) THEN 'late' END AS reason
    FROM arrivals LEFT JOIN ${latest_version_rows} USING (application_id, service_id, service, metric, ts_hour)
    GROUP BY application_id, service_id, service, ts_hour
)
SELECT * FROM ${project_metric_rows} JOIN stale USING (application_id, service_id, service, ts_hour)
WHERE reason IS NOT NULL
QUALIFY project_id = max(project_id) OVER (PARTITION BY application_id, service_id, service, ts_hour)
