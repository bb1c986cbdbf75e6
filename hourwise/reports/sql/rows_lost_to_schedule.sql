WITH marked AS (
    SELECT *, coalesce(ingested_at > updated_at, true) AS is_lost
    FROM ${closed_hours_only}
    LEFT JOIN (SELECT DISTINCT ts_hour, updated_at FROM ${scheduled_refreshes}) ON ts_hour = date_trunc('hour', ts)
)
SELECT application_id, ts::DATE AS day, count(*) AS source_rows, count(*) FILTER (is_lost) AS lost_rows,
       count(*) FILTER (is_lost AND (success_rate < success_target OR response_success_rate < response_target_percent))
           AS lost_bad_rows,
       coalesce(sum(total_count) FILTER (is_lost), 0)::BIGINT AS lost_requests
FROM marked
GROUP BY application_id, day
