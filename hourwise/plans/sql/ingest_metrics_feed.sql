WITH members AS (
    SELECT line_id, name, json_type(object, '$.' || name) AS kind, object ->> ('$.' || name) AS text
    FROM (
        SELECT *, unnest([
            'application_id', 'service_id', 'project_id', 'service', 'success_rate', 'success_target',
            'response_success_rate', 'response_target_percent', 'total_count', 'response_breach_count',
            'sum_response_time', 'p90_latency'
        ]) AS name
        FROM ${feed_objects}
    )
), checked AS (
    SELECT *, name IN ('application_id', 'service_id', 'project_id', 'service') AS is_identity,
           coalesce(CASE
               WHEN name = 'service' THEN kind = 'VARCHAR'
               WHEN suffix(name, '_id') OR suffix(name, '_count')
                   THEN regexp_full_match(text, '-?(0|[1-9][0-9]*)') AND try_cast(text AS BIGINT) IS NOT NULL
               ELSE kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           END, false) AS fits
    FROM members
), verdicts AS (
    SELECT line_id, ts, map(list(name), list(text)) AS texts,
           CASE WHEN object IS NULL THEN 'malformed'
                WHEN bool_or(is_identity AND NOT fits) THEN 'bad_identity'
                WHEN ts IS NULL THEN 'bad_ts'
                WHEN bool_or(text IS NOT NULL AND NOT fits) THEN 'bad_measure'
                ELSE 'accepted' END AS verdict
    FROM checked JOIN ${feed_objects} USING (line_id) JOIN ${normalize_timestamps} USING (line_id)
    GROUP BY line_id, ts, object
), kept AS (
    SELECT line_id, verdict, if(verdict = 'accepted', ts, NULL) AS ts, if(verdict = 'accepted', texts, NULL) AS texts
    FROM verdicts
)
SELECT line_id, verdict,
       texts['application_id']::BIGINT AS application_id, texts['service_id']::BIGINT AS service_id,
       texts['project_id']::BIGINT AS project_id, texts['service'] AS service, ts,
       texts['success_rate']::DOUBLE AS success_rate, texts['success_target']::DOUBLE AS success_target,
       texts['response_success_rate']::DOUBLE AS response_success_rate,
       texts['response_target_percent']::DOUBLE AS response_target_percent,
       texts['total_count']::BIGINT AS total_count, texts['response_breach_count']::BIGINT AS response_breach_count,
       texts['sum_response_time']::DOUBLE AS sum_response_time, texts['p90_latency']::DOUBLE AS p90_latency
FROM kept
