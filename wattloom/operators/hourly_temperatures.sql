-- uses: hourly_weather
SELECT locationid, date_hour, temperature FROM hourly_weather
WHERE date_hour = date_trunc('hour', date_hour) AND temperature IS NOT NULL
