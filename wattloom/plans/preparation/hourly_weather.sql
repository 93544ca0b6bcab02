-- uses: weather_pivot
SELECT locationid, date_hour, temperature, humidity, windspeed, conditions FROM weather_pivot
