WITH given AS (SELECT * FROM stored_features), stored_features AS (SELECT * FROM given WHERE false)
SELECT * FROM ${append_run_audit}
