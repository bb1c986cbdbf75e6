WITH slots AS (
    SELECT application_id, service_id, slot, sum(missed) AS missed, sum(allowed) AS allowed
    FROM ${budgeted_windows} WHERE metric = 'success_rate' GROUP BY ALL
), burns AS (
    SELECT application_id, service_id, slot, missed / nullif(allowed, 0) AS burn_5m,
           sum(missed) OVER half_hour / nullif(sum(allowed) OVER half_hour, 0) AS burn_30m,
           sum(missed) OVER one_hour / nullif(sum(allowed) OVER one_hour, 0) AS burn_1h,
           sum(missed) OVER six_hours / nullif(sum(allowed) OVER six_hours, 0) AS burn_6h
    FROM slots
    WINDOW half_hour AS (PARTITION BY application_id, service_id ORDER BY slot RANGE INTERVAL 25 MINUTE PRECEDING),
           one_hour AS (PARTITION BY application_id, service_id ORDER BY slot RANGE INTERVAL 55 MINUTE PRECEDING),
           six_hours AS (PARTITION BY application_id, service_id ORDER BY slot RANGE INTERVAL 355 MINUTE PRECEDING)
)
SELECT application_id, service_id, slot,
       CASE WHEN round(burn_1h, 6) > 14.4 AND round(burn_5m, 6) > 14.4 THEN 'page'
            WHEN round(burn_6h, 6) > 6 AND round(burn_30m, 6) > 6 THEN 'ticket' END AS severity,
       burn_5m, burn_30m, burn_1h, burn_6h
FROM burns
WHERE severity IS NOT NULL
