WITH texts AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents UNION ALL SELECT item_id, true, text FROM benchmark)
),
runs AS (
    SELECT id, is_item, place, list(word) OVER (
        PARTITION BY id, is_item ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS run
    FROM (SELECT id, is_item, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
),
windows AS (SELECT id AS item_id, run FROM runs WHERE is_item AND (len(run) = 13 OR place = 0)),
hits AS (
    SELECT id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (
        SELECT id, item_id, unnest(range(place, place + len(windows.run))) AS hit
        FROM runs JOIN windows ON runs.run[1] = windows.run[1]
        WHERE NOT is_item AND runs.run[:len(windows.run)] = windows.run
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
