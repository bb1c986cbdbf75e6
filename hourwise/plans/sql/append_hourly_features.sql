SELECT strftime(ts_hour, '%Y%m')::INT AS ts_month, metric,
       count(*) AS feature_rows, min(ts_hour) AS first_hour, max(ts_hour) AS last_hour
FROM (SELECT * FROM stored_features UNION ALL BY NAME SELECT * FROM ${range_features})
GROUP BY ALL
