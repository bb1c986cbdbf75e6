WITH gaps AS (
    SELECT application_id, service_id, slot + INTERVAL 5 MINUTE AS gap_start,
           lead(slot) OVER (PARTITION BY application_id, service_id ORDER BY slot) AS gap_end
    FROM ${rated_windows}
)
SELECT *, date_diff('minute', gap_start, gap_end) // 5 AS missing_slots,
       greatest(date_diff('hour', date_trunc('hour', gap_start + INTERVAL 55 MINUTE), date_trunc('hour', gap_end)), 0)
           AS empty_hours
FROM gaps
WHERE gap_end > gap_start
