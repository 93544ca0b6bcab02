-- uses: join_weather_nearest_hour
SELECT row_id, coalesce(temperature, 10) AS temperature, coalesce(humidity, 0) AS humidity,
    coalesce(windspeed, 0) AS windspeed
FROM join_weather_nearest_hour
