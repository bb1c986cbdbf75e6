WITH sided AS (
    SELECT *, ts_hour > max(ts_hour) OVER () - INTERVAL 168 HOUR AS is_recent
    FROM ${latest_version_rows} WHERE metric = 'latency'
), listed AS (
    SELECT application_id, service_id, service, feature,
           list(value) FILTER (NOT is_recent) AS earlier, list(value) FILTER (is_recent) AS recent
    FROM (
        SELECT *, unnest(['success_rate_avg', 'total_requests', 'avg_latency']) AS feature,
                  unnest([success_rate_avg, total_requests, avg_latency]) AS value
        FROM sided
    )
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT application_id, service_id, service, feature, len(earlier) AS earlier_values, len(recent) AS recent_values,
       list_median(earlier) AS earlier_median, list_median(recent) AS recent_median,
       list_max([
           abs(len([e FOR e IN earlier IF e <= x]) / len(earlier) - len([r FOR r IN recent IF r <= x]) / len(recent))
           FOR x IN list_concat(earlier, recent)
       ]) AS distance
FROM listed
WHERE len(earlier) >= 10 AND len(recent) >= 10
