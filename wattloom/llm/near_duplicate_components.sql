WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[n:n + 1], ' ') FOR n IN range(1, greatest(len(w), 2))]) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM words
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n_shingles
