SELECT DISTINCT incident_id, application_id, w.service_id, ts, date_diff('second', ts, opened_at) AS lead_seconds
FROM incidents i JOIN ${rated_windows} w USING (application_id)
WHERE kind <> 'maintenance' AND is_bad AND (i.service_id IS NULL OR i.service_id = w.service_id)
  AND ts BETWEEN opened_at - INTERVAL 60 MINUTE AND opened_at + INTERVAL 15 MINUTE
