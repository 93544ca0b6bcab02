-- uses: text_cells, text_levels
WITH used AS (
    SELECT place, level, (row_number() OVER (ORDER BY position) - 1)::INT AS number
    FROM text_levels
    WHERE place <= 21 AND (n_train > 0 OR level IS NULL)
)
SELECT row_id, list(number ORDER BY number) AS indicators
FROM text_cells AS c JOIN used ON used.place = c.place AND used.level IS NOT DISTINCT FROM c.level
WHERE split = 'train'
GROUP BY row_id
