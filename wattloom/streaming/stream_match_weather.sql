-- uses: timed_readings, weather_observations
SELECT r.row_id, w.row_id AS weather_row_id, location, date_hour, measure AS temperature, total_consumption_wh
FROM timed_readings AS r
JOIN homes USING (homeid)
JOIN weather_observations AS w ON locationid = location AND date_hour = nearest_hour
WHERE weather_type = 'temperature' AND measure IS NOT NULL
