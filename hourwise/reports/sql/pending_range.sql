WITH bounds AS (
    SELECT ${earliest_source_hour} AS earliest_source_hour, ${latest_safe_hour} AS latest_safe_hour,
           ${last_complete_hour} AS cursor_hour
), decided AS (
    SELECT *, greatest(earliest_source_hour, cursor_hour + INTERVAL 1 HOUR) AS start,
           CASE WHEN latest_safe_hour IS NULL THEN 'noop' WHEN start > latest_safe_hour THEN 'up_to_date'
                ELSE 'pending' END AS status
    FROM bounds
)
SELECT status, earliest_source_hour, latest_safe_hour, cursor_hour,
       if(status = 'pending', start, NULL) AS start_hour,
       if(status = 'pending', latest_safe_hour, NULL) AS end_hour,
       if(status = 'pending', date_diff('hour', start, latest_safe_hour) + 1, 0) AS pending_hours,
       (SELECT count(*) FROM metrics_5m WHERE date_trunc('hour', ts) BETWEEN start AND latest_safe_hour) AS pending_rows
FROM decided
