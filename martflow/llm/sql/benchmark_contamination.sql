WITH texts AS (
    SELECT 'document' AS kind, doc_id::VARCHAR AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS passage
    FROM split WHERE kind = 'item' AND len(words) > 0
), document_windows AS (
    SELECT id, size, unnest(range(1, len(words) - size + 2)) AS first_word,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM split, (SELECT DISTINCT size FROM item_windows) WHERE kind = 'document'
), hits AS (
    SELECT id, item_id, unnest(range(first_word, first_word + size)) AS word
    FROM document_windows JOIN item_windows USING (size, passage)
), found AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items FROM hits GROUP BY id
)
SELECT id::BIGINT AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (id) WHERE kind = 'document'
