WITH bad AS (
    SELECT *, count(*) OVER (PARTITION BY application_id, service_id) AS slots
    FROM (
        SELECT DISTINCT application_id, service_id, slot FROM ${rated_windows} WHERE metric = 'success_rate' AND is_bad
    )
)
SELECT application_id, a.service_id AS service_a, b.service_id AS service_b, a.slots AS bad_a, b.slots AS bad_b,
       count(*) AS shared_slots, count(*) / (a.slots + b.slots - count(*)) AS overlap
FROM bad a JOIN bad b USING (application_id, slot)
WHERE a.service_id < b.service_id
GROUP BY application_id, a.service_id, b.service_id, a.slots, b.slots
HAVING shared_slots >= 6 AND overlap >= 0.25
