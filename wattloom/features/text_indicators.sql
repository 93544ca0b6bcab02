-- Each row's 25 indicators of the calendar recipe.
-- uses: text_cells, text_levels
SELECT split, row_id, list(position ORDER BY position) AS all_indicators
FROM text_cells AS c JOIN text_levels AS l ON l.place = c.place AND l.level IS NOT DISTINCT FROM c.level
GROUP BY ALL
