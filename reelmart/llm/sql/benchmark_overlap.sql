-- Per document: its words, how many of them lie in a window of a benchmark item, and the items of those windows.
WITH texts AS (
    SELECT kind, id, row_number() OVER () AS row_no,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT 'document' AS kind, doc_id AS id, text FROM documents
        UNION ALL SELECT 'item', item_id, text FROM benchmark
    )
),
placed AS MATERIALIZED (
    SELECT kind, id, row_no, len(words) AS n_words,
        unnest(words || ['']) AS word, unnest(range(len(words) + 1)) AS place
    FROM texts
),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM placed WHERE word != ''
),
windows AS (
    SELECT DISTINCT id::VARCHAR AS item_id, run FROM ahead WHERE kind = 'item' AND len(run) = least(n_words, 13)
),
hits AS (
    SELECT row_no, item_id, unnest(range(place, place + size)) AS hit
    FROM ahead, (SELECT DISTINCT len(run) AS size FROM windows), windows
    WHERE kind = 'document' AND len(ahead.run) >= size AND ahead.run[1:size] = windows.run
),
totals AS (
    SELECT row_no, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM hits GROUP BY row_no
)
SELECT id AS doc_id, n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= n_words, false) AS contaminated
FROM placed LEFT JOIN totals USING (row_no)
WHERE kind = 'document' AND place = 0
