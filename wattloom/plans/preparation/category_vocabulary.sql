-- uses: text_levels
SELECT position, column_name, level, column_name || '_' || coalesce(level, 'nan') AS feature, n_train, n_score
FROM text_levels
WHERE place <= 22
