SELECT * EXCLUDE (written_now) FROM ${incremental_rollup}
WHERE ts_hour IN (SELECT ts_hour FROM stored_features) AND coalesce(ts_hour > ${last_complete_hour}, true)
