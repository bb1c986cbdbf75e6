WITH counted AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) - unnest([0, 15, 30, 45]) * INTERVAL 1 MINUTE AS span_start
    FROM ${budgeted_windows} WHERE metric = 'success_rate'
)
SELECT application_id, span_start, span_start + INTERVAL 1 HOUR AS span_end, count(*) AS windows,
       count(*) FILTER (is_bad) AS bad_windows, sum(total_count)::BIGINT AS requests,
       sum(missed) / nullif(sum(allowed), 0) AS burn_rate
FROM counted
WHERE span_start + INTERVAL 1 HOUR <= (SELECT max(ts) FROM counted)
GROUP BY application_id, span_start
