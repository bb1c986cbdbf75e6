SELECT if(status = 'pending', 'success', status) AS status,
       latest_safe_hour AS source_latest_safe_hour, cursor_hour AS last_processed_hour_before_run,
       start_hour AS first_hour_processed, end_hour AS last_hour_processed, pending_hours AS total_hours_processed,
       (pending_hours >= 24)::SMALLINT AS batch_mode, (pending_hours // 24)::INT AS batch_count
FROM ${pending_range}
