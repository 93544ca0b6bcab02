-- uses: union_by_name
SELECT * EXCLUDE (split) FROM union_by_name WHERE split = 'score'
