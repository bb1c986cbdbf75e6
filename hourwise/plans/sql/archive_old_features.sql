WITH current_rows AS ${latest_version_rows}
SELECT * FROM ${condensed_days} WHERE (SELECT max(ts_hour)::DATE FROM stored_features) - day > 14
