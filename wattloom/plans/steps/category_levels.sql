-- uses: physics_cells
SELECT (row_number() OVER (ORDER BY place, level NULLS LAST) - 1)::INT AS position, column_name, level,
    count(row_id) AS n_train
FROM (
    SELECT row_id, place, column_name, level FROM physics_cells WHERE split = 'train'
    UNION ALL VALUES (NULL, 1, 'room_type', NULL), (NULL, 2, 'location', NULL), (NULL, 3, 'hometype', NULL)
)
GROUP BY place, column_name, level
