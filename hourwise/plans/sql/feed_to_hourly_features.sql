WITH metrics_5m AS (
    SELECT * FROM ${ingest_metrics_feed} JOIN metrics_feed USING (line_id)
    WHERE verdict = 'accepted' AND year(ts) >= 2000 AND ts <= received_at
    QUALIFY row_number() OVER (
        PARTITION BY application_id, service_id, project_id, service, ts ORDER BY received_at DESC, line_id DESC
    ) = 1
)
SELECT * FROM ${hourly_features}
