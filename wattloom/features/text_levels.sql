-- Every indicator of the calendar recipe; those of the cyclic recipe come first.
-- uses: text_cells
SELECT (row_number() OVER (ORDER BY place, level NULLS LAST) - 1)::INT AS position, place, column_name, level,
    count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'score') AS n_score
FROM (
    SELECT split, place, column_name, level FROM text_cells
    UNION ALL SELECT DISTINCT NULL, place, column_name, NULL FROM text_cells
)
GROUP BY place, column_name, level
