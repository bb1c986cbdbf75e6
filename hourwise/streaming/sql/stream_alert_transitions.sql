WITH slots AS (
    SELECT application_id, service_id, slot, bool_or(is_bad) AS is_bad
    FROM ${rated_windows}
    WHERE metric = 'success_rate' AND rate IS NOT NULL AND target IS NOT NULL
    GROUP BY application_id, service_id, slot
    QUALIFY slot < max(slot) OVER ()
), third_in_a_row AS (
    SELECT * FROM slots
    WINDOW in_order AS (PARTITION BY application_id, service_id ORDER BY slot)
    QUALIFY is_bad = lag(is_bad) OVER in_order AND is_bad = lag(is_bad, 2) OVER in_order
), changes AS (
    SELECT * FROM third_in_a_row
    QUALIFY is_bad <> lag(is_bad, 1, false) OVER (PARTITION BY application_id, service_id ORDER BY slot)
)
SELECT application_id, service_id, slot, if(is_bad, 'firing', 'resolved') AS state,
       (sum(is_bad::INT) OVER (PARTITION BY application_id, service_id ORDER BY slot))::INT AS alert_number
FROM changes
