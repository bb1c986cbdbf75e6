WITH marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM incidents i
        WHERE kind = 'maintenance' AND i.application_id = w.application_id
          AND (i.service_id IS NULL OR i.service_id = w.service_id)
          AND opened_at < ts + INTERVAL 5 MINUTE AND (closed_at IS NULL OR (closed_at > ts AND closed_at > opened_at))
    ) AS is_excused
    FROM ${rated_windows} w
)
SELECT application_id, service_id, metric, strftime(ts, '%Y%m')::INT AS ts_month, count(*) AS total_windows,
       count(*) FILTER (is_excused) AS excused_windows,
       count(*) FILTER (is_excused AND is_bad) AS excused_bad_windows,
       count(*) FILTER (NOT is_excused AND is_bad) AS bad_windows,
       bad_windows / nullif(total_windows - excused_windows, 0) AS breach_ratio
FROM marked
GROUP BY application_id, service_id, metric, ts_month
