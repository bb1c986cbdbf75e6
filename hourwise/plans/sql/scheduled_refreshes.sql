WITH due AS (
    SELECT unnest(generate_series(
        date_trunc('hour', min(ingested_at)) + INTERVAL 25 MINUTE, max(ingested_at) + INTERVAL 1 HOUR, INTERVAL 1 HOUR
    )) AS due_at
    FROM metrics_5m
), hours AS (
    SELECT date_trunc('hour', ts) AS ts_hour, min(ingested_at) AS first_arrival FROM metrics_5m GROUP BY ALL
), closed AS (
    SELECT due_at, ts_hour FROM due JOIN hours ON first_arrival <= due_at
    QUALIFY ts_hour < max(ts_hour) OVER (PARTITION BY due_at)
), published AS (
    SELECT due_at, ts_hour FROM closed
    QUALIFY coalesce(
        ts_hour > max(ts_hour) OVER (ORDER BY due_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING),
        true
    )
), periods AS (
    SELECT *, ts_hour AS period FROM ${rated_windows} JOIN published USING (ts_hour) WHERE ingested_at <= due_at
)
SELECT m.*, due_at AS updated_at FROM ${period_measures} m JOIN published USING (ts_hour)
