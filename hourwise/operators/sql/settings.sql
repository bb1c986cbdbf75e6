-- The change that counts for each service and date.
SELECT * FROM slo_targets
QUALIFY row_number() OVER (PARTITION BY service_id, valid_from ORDER BY change_id DESC) = 1
