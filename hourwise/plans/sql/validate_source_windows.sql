WITH flagged AS (
    SELECT application_id, ts::DATE AS day,
           success_rate + success_target + response_success_rate + response_target_percent
               + total_count + response_breach_count + sum_response_time + p90_latency IS NULL AS is_missing,
           least(success_rate, success_target, response_success_rate, response_target_percent, 0) < 0
               OR greatest(success_rate, success_target, response_success_rate, response_target_percent, 0) > 100
               AS is_out_of_range,
           least(total_count, response_breach_count, sum_response_time, p90_latency, 0) < 0 AS is_negative,
           coalesce(response_breach_count > total_count, false) AS is_excessive,
           epoch_us(ts) % 300000000 <> 0 AS is_off_grid,
           ts > ingested_at AS is_future,
           is_missing OR is_out_of_range OR is_negative OR is_excessive OR is_off_grid OR is_future AS is_faulty
    FROM metrics_5m
)
SELECT application_id, day, count(*) AS source_rows,
       count(*) FILTER (is_missing) AS missing_measure,
       count(*) FILTER (is_out_of_range) AS percent_out_of_range,
       count(*) FILTER (is_negative) AS negative_measure,
       count(*) FILTER (is_excessive) AS breaches_exceed_requests,
       count(*) FILTER (is_off_grid) AS off_grid,
       count(*) FILTER (is_future) AS future_dated,
       count(*) FILTER (NOT is_faulty) AS clean_rows,
       count(*) FILTER (is_faulty) AS quarantined_rows
FROM flagged
GROUP BY application_id, day
