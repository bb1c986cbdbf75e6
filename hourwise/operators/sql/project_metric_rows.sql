WITH periods AS (SELECT *, ts_hour AS period FROM ${rated_windows})
SELECT * FROM ${period_measures}
