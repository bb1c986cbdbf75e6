SELECT *, strftime(ts_hour, '%Y%m')::INT AS ts_month FROM ${latest_version_rows}
