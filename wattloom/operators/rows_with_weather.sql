-- Training and scoring rows with their location and its weather at the nearest hour.
-- uses: stacked_rows, hourly_weather
SELECT stacked_rows.*, location, temperature, humidity, windspeed, conditions
FROM stacked_rows
LEFT JOIN homes USING (homeid)
LEFT JOIN hourly_weather ON locationid = location AND date_hour = nearest_hour
