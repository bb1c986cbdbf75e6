-- Both metrics for the default range of the range rollups.
SELECT * FROM ${project_metric_rows}
WHERE ts_hour >= TIMESTAMP '2025-02-24 06:00:00' AND ts_hour < TIMESTAMP '2025-03-03 12:00:00'
