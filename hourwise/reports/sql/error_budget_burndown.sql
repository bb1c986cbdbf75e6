WITH hours AS (
    SELECT application_id, service_id, metric, ts_hour, sum(missed) AS missed, sum(allowed) AS allowed
    FROM ${budgeted_windows} GROUP BY ALL
), running AS (
    SELECT *, sum(missed) OVER to_date AS missed_to_date, sum(allowed) OVER to_date AS allowed_to_date
    FROM hours
    WINDOW to_date AS (PARTITION BY application_id, service_id, metric, date_trunc('month', ts_hour) ORDER BY ts_hour)
)
SELECT *, missed_to_date / nullif(allowed_to_date, 0) AS budget_used,
       missed_to_date - allowed_to_date > 0.00001 AS exhausted
FROM running
