-- uses: tag_split, drop_columns
SELECT * FROM tag_split UNION ALL BY NAME SELECT 'score' AS split, * FROM drop_columns
