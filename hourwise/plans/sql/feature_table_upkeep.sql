WITH refreshed AS ${refreshed_versions},
repaired AS (
    FROM refreshed
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '9001-01-01' AS updated_at
    FROM (WITH stored_features AS (FROM refreshed) FROM ${repair_stale_hours})
),
current_rows AS (WITH stored_features AS (FROM repaired) FROM ${latest_version_rows})
SELECT application_id, service_id, service, metric, day, if(max(day) OVER () - day > 6, 'archive', 'hourly') AS tier,
       * EXCLUDE (application_id, service_id, service, metric, day)
FROM ${condensed_days}
