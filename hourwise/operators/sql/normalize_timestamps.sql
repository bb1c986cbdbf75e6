WITH spelled AS (
    SELECT line_id, json_type(object, '$.ts') AS kind, object ->> '$.ts' AS text FROM ${feed_objects}
), parts AS (
    SELECT line_id,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (kind = 'VARCHAR' AND regexp_full_match(text, '[0-9]+'))
                THEN try_cast(text AS DECIMAL(30, 6)) END AS seconds,
           regexp_extract(
               CASE WHEN kind = 'VARCHAR' THEN text END,
               '^([2-9]\d{3}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?)'
               || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
               ['day', 'clock', 'sign', 'hours', 'minutes']
           ) AS iso
    FROM spelled
), times AS (
    SELECT line_id, seconds,
           CASE WHEN seconds <> 0 AND seconds >= -62135596800 AND seconds < 253402300800
                THEN make_timestamp((seconds * 1000000)::BIGINT)
                ELSE try_cast(iso.day AS DATE) + coalesce(try_cast(nullif(iso.clock, '') AS TIME), TIME '00:00:00')
                     - to_minutes(coalesce(try_cast(iso.sign || iso.hours AS INT) * 60
                                           + try_cast(iso.sign || iso.minutes AS INT), 0))
           END AS found
    FROM parts
)
SELECT line_id, CASE WHEN year(found) <= 9999 THEN found END AS ts,
       CASE WHEN year(found) <= 9999 THEN if(seconds IS NULL, 'iso', 'epoch') END AS form
FROM times
