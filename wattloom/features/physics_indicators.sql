-- uses: physics_cells, category_levels
SELECT split, row_id, coalesce(list(position ORDER BY position) FILTER (position IS NOT NULL), []) AS indicators
FROM physics_cells AS c
LEFT JOIN category_levels AS l ON l.column_name = c.column_name AND l.level IS NOT DISTINCT FROM c.level
GROUP BY split, row_id
