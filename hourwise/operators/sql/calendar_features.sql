SELECT *, isodow(ts)::SMALLINT AS day_of_week, hour(ts)::SMALLINT AS hour FROM ${hour_bucket}
