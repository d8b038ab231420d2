-- How much of each document is benchmark text, from joining every run of words to the items' windows.
WITH worded AS (
    SELECT side, id, coalesce(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ), []) AS words
    FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents UNION ALL SELECT 'item', item_id, text FROM benchmark)
),
windows AS (
    SELECT DISTINCT id AS item_id, size,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM (SELECT *, least(len(words), 13) AS size FROM worded WHERE side = 'item' AND len(words) > 0)
),
runs AS (
    SELECT id, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM worded WHERE side = 'document')
),
hits AS (
    SELECT id, count(DISTINCT word) AS words_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT id, item_id, unnest(range(start, start + size)) AS word FROM runs JOIN windows USING (run))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE side = 'document'
