-- Without updated_at, which is the time of the write.
SELECT * FROM ${project_metric_rows} WHERE ts_hour <= ${latest_safe_hour}
