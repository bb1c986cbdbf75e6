SELECT *, min(ingested_at) OVER (PARTITION BY application_id, service_id, project_id, service, ts) AS first_ingested_at
FROM metrics_5m
QUALIFY row_number() OVER (
    PARTITION BY application_id, service_id, project_id, service, ts
    ORDER BY ingested_at DESC, total_count DESC NULLS LAST,
             success_rate DESC NULLS LAST, success_target DESC NULLS LAST,
             response_success_rate DESC NULLS LAST, response_target_percent DESC NULLS LAST,
             response_breach_count DESC NULLS LAST, sum_response_time DESC NULLS LAST, p90_latency DESC NULLS LAST
) = 1
