SELECT ts_hour FROM stored_features GROUP BY ts_hour HAVING count(DISTINCT metric) = 2
