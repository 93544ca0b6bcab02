-- uses: text_levels
SELECT replace(column_name, '_cat', '') AS attribute, level, n_train, n_score,
    n_train / nullif((SELECT count(*) FROM readings), 0) AS train_share,
    n_score / nullif((SELECT count(*) FROM scoring_rows), 0) AS score_share,
    n_train = 0 AS unseen
FROM text_levels
WHERE column_name IN ('type', 'location', 'hometype', 'room_type', 'hour_cat', 'month_cat') AND n_train + n_score > 0
