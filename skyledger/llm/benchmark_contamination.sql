WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
),
split AS (
    SELECT doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM texts
),
sizes AS (SELECT DISTINCT least(13, len(words)) AS size FROM split WHERE doc_id IS NULL AND len(words) > 0),
placed AS (SELECT doc_id, item_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS start FROM split),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id, item_id ORDER BY start ROWS BETWEEN 0 PRECEDING AND 12 FOLLOWING) AS run
    FROM placed
),
windows AS (SELECT item_id, run FROM ahead WHERE doc_id IS NULL AND len(run) = least(13, n)),
occurrences AS (
    SELECT doc_id, w.item_id, unnest(range(start, start + size)) AS hit
    FROM (SELECT doc_id, start, size, run[:size] AS run FROM ahead, sizes WHERE doc_id IS NOT NULL AND len(run) >= size)
    JOIN windows w USING (run)
),
hits AS (SELECT doc_id, count(DISTINCT hit) AS n, list_sort(list(DISTINCT item_id)) AS items FROM occurrences GROUP BY 1)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
