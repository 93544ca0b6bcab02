-- uses: hourly_weather, weather_observations
SELECT hourly_weather.*, count(*) AS n_observations
FROM hourly_weather JOIN weather_observations USING (locationid, date_hour)
GROUP BY ALL
