-- uses: weather_observations
SELECT locationid, date_hour, weather_type, count(*) AS n_rows, count(DISTINCT value) AS n_values,
    arg_min(value, row_id) AS first_text, arg_max(value, row_id) AS last_text,
    weather_type <> 'conditions' AND first(measure ORDER BY row_id) IS NULL AND count(measure) > 0 AS junk_first
FROM weather_observations
GROUP BY locationid, date_hour, weather_type
HAVING n_values > 1
