-- uses: coerce_numeric
SELECT row_id, weather_type, number * 0.1::DOUBLE AS measure
FROM weather JOIN coerce_numeric USING (row_id)
WHERE weather_type IN ('temperature', 'humidity', 'windspeed')
