WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), places AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS ahead
    FROM (
        SELECT doc_id, item_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM texts
    )
), hits AS (
    SELECT here.doc_id, item.item_id::VARCHAR AS item_id, unnest(range(here.place, here.place + len(item.ahead))) AS hit
    FROM places AS here JOIN places AS item ON here.word = item.word AND here.ahead[:len(item.ahead)] = item.ahead
    WHERE here.doc_id IS NOT NULL AND item.doc_id IS NULL AND item.place <= greatest(item.n_words - 9, 1)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT hits.item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
