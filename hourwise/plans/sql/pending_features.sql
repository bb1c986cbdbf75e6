-- The rows that one refresh of the stored features writes.
SELECT * FROM ${hourly_features} WHERE coalesce(ts_hour > ${last_complete_hour}, true)
