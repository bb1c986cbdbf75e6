WITH moments AS (
    SELECT application_id, service_id, ts, project_id, service FROM metrics_5m
    QUALIFY row_number() OVER (PARTITION BY application_id, service_id, ts ORDER BY project_id DESC, service DESC) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY application_id, service_id ORDER BY ts)
              - row_number() OVER (PARTITION BY application_id, service_id, project_id, service ORDER BY ts) AS run
    FROM moments
), spans AS (
    SELECT application_id, service_id, project_id, service, min(ts) AS valid_from, count(*) AS windows
    FROM runs GROUP BY application_id, service_id, project_id, service, run
)
SELECT application_id, service_id, (row_number() OVER in_order)::INT AS version, project_id, service,
       valid_from, lead(valid_from) OVER in_order AS valid_to, windows
FROM spans
WINDOW in_order AS (PARTITION BY application_id, service_id ORDER BY valid_from)
