-- uses: valid_times, coerce_numeric
SELECT row_id, locationid, moment AS date_hour, weather_type, weather.value, number * 0.1::DOUBLE AS measure
FROM weather JOIN valid_times ON text = weather.date_hour JOIN coerce_numeric USING (row_id)
WHERE weather_type IN ('temperature', 'humidity', 'windspeed', 'conditions')
    AND locationid IS NOT NULL AND weather.value IS NOT NULL
