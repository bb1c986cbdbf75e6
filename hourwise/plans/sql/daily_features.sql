WITH periods AS (SELECT *, ts::DATE AS period FROM ${rated_windows} QUALIFY period < max(period) OVER ())
SELECT * EXCLUDE (hour) RENAME (ts_hour AS day) FROM ${period_measures}
