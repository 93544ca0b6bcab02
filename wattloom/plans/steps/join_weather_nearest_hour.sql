-- uses: rows_with_weather
SELECT * EXCLUDE (split, nearest_hour) FROM rows_with_weather WHERE split = 'train'
