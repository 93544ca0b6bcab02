WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
), words AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS w
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(w), 10) AS width FROM words WHERE is_item AND len(w) > 0
), runs AS (
    SELECT is_item, id, width, unnest(range(1, len(w) - width + 2)) AS start,
        unnest([array_to_string(w[n:n + width - 1], ' ') FOR n IN range(1, len(w) - width + 2)]) AS run
    FROM words, widths
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.start, doc.start + doc.width)) AS word
    FROM runs AS doc JOIN runs AS item USING (run) WHERE item.is_item AND NOT doc.is_item
), totals AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM words LEFT JOIN totals USING (id)
WHERE NOT is_item
