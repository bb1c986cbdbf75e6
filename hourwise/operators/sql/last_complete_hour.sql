SELECT max(ts_hour) AS cursor_hour FROM ${complete_hours}
