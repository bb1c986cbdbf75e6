WITH RECURSIVE pairs AS ${co_breach_pairs}, linked AS (
    SELECT application_id, service_a AS near, service_b AS far FROM pairs
    UNION ALL
    SELECT application_id, service_b, service_a FROM pairs
), reach AS (
    SELECT DISTINCT application_id, service_id, service_id AS reached FROM metrics_5m
    UNION
    SELECT reach.application_id, service_id, far
    FROM reach JOIN linked ON reach.application_id = linked.application_id AND reached = near
)
SELECT application_id, service_id, min(reached) AS domain_id, count(*) AS domain_size,
       (SELECT count(*) FROM linked WHERE linked.application_id = reach.application_id AND near = service_id) AS links
FROM reach
GROUP BY application_id, service_id
