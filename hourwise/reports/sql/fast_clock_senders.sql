WITH ahead AS (
    SELECT *, date_trunc('hour', ingested_at) + INTERVAL 25 MINUTE AS same_hour,
           if(ingested_at <= same_hour, same_hour, same_hour + INTERVAL 1 HOUR) AS seen_at
    FROM metrics_5m WHERE ts > ingested_at
)
SELECT application_id, service_id, count(*) AS future_rows,
       max(date_diff('second', ingested_at, ts)) AS most_seconds_ahead, max(ingested_at) AS last_sent_at,
       len(list_distinct(flatten(list(range(seen_at, date_trunc('hour', ts), INTERVAL 1 HOUR))))) AS refreshes_misled
FROM ahead
GROUP BY application_id, service_id
