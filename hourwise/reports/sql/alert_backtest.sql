WITH policies(policy) AS (
    VALUES ('page'), ('all')
), alerts AS (
    SELECT application_id, service_id, policy, policy IN ('all', severity) AS is_used,
           slot + INTERVAL 5 MINUTE AS raised_at
    FROM ${burn_rate_alerts}, policies
), outages AS (
    SELECT * FROM incidents, policies
    WHERE kind = 'outage' AND coalesce(closed_at > opened_at, true)
      AND opened_at BETWEEN (SELECT min(ts) FROM metrics_5m) AND (SELECT max(ts) FROM metrics_5m)
), matches AS (
    SELECT alerts.*, incident_id, epoch(opened_at) - epoch(raised_at) AS lead
    FROM alerts JOIN outages USING (application_id, policy)
    WHERE is_used AND coalesce(outages.service_id = alerts.service_id, true)
      AND raised_at >= opened_at - INTERVAL 60 MINUTE AND coalesce(raised_at <= closed_at, true)
), events AS (
    SELECT application_id, policy, if(is_used, 'alert', 'unused') AS event, NULL::DOUBLE AS lead FROM alerts
    UNION ALL
    SELECT application_id, policy, 'outage', NULL FROM outages
    UNION ALL
    SELECT application_id, policy, 'confirmed', NULL FROM matches GROUP BY application_id, policy, service_id, raised_at
    UNION ALL
    SELECT application_id, policy, 'caught', max(lead) FROM matches GROUP BY application_id, policy, incident_id
)
SELECT application_id, policy, count(*) FILTER (event = 'alert') AS alerts,
       count(*) FILTER (event = 'confirmed') AS confirmed_alerts, count(*) FILTER (event = 'outage') AS outages,
       count(lead) AS caught_outages, median(lead) AS median_lead_seconds
FROM events
GROUP BY application_id, policy
