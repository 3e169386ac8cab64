WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)),
placed AS (SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS word_no FROM texts),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run FROM placed),
windows AS (SELECT id AS item_id, run FROM ahead WHERE is_item AND len(run) = least(n_words, 10)),
runs AS (
    SELECT id, word_no, run[:width] AS run
    FROM ahead JOIN (SELECT DISTINCT len(run) AS width FROM windows) ON width <= len(run) WHERE NOT is_item),
hit_words AS (SELECT id, item_id, unnest(range(word_no, word_no + len(run))) AS word_no FROM runs JOIN windows USING (run)),
hits AS (
    SELECT id, count(DISTINCT word_no) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items FROM hit_words GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
