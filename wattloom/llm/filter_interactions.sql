WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality = 1 AS is_good, toxic = 1 AS is_toxic, concat(
        if(len(words) < 50, 'A', ''),
        if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT [a.letter, b.letter, c.letter, d.letter, e.letter] AS chosen
    FROM letters AS a, letters AS b, letters AS c, letters AS d, letters AS e
    WHERE len(list_distinct(chosen)) = 5
), applied AS (
    SELECT *, coalesce(list_position([contains(failed, letter) FOR letter IN chosen], true), 6) AS removed_at
    FROM judged, orders
), counted AS (
    SELECT part, array_to_string(chosen, '') AS filter_order, step::INT AS step, chosen[step] AS letter,
        count(*) FILTER (removed_at > step) AS kept,
        count(*) FILTER (removed_at = step) AS removed,
        count(*) FILTER (removed_at < step AND contains(failed, chosen[step])) AS redundant,
        count(*) FILTER (failed = chosen[step]) AS unique_fails,
        count(*) FILTER (removed_at = step AND is_good) AS good_lost,
        count(*) FILTER (removed_at = step AND is_toxic) AS toxic_lost
    FROM applied, range(1, 6) AS steps(step)
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counted
