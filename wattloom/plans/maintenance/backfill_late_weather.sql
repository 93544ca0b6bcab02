-- uses: delivered_weather, weather_observations, rows_with_weather
WITH late AS (
    SELECT locationid, try_strptime(date_hour, '%Y-%m-%d %H:%M:%S') AS moment, weather_type,
        first(value ORDER BY file_name, line_no) AS text
    FROM delivered_weather
    WHERE value IS NOT NULL AND strftime(moment, '%Y-%m-%d %H:%M:%S') = date_hour
    GROUP BY ALL
), news AS (
    SELECT locationid AS location, moment AS nearest_hour,
        max(try_cast(text AS DOUBLE) * 0.1) FILTER (weather_type = 'temperature') AS new_temperature,
        max(try_cast(text AS DOUBLE) * 0.1) FILTER (weather_type = 'humidity') AS new_humidity,
        max(try_cast(text AS DOUBLE) * 0.1) FILTER (weather_type = 'windspeed') AS new_windspeed
    FROM late
    ANTI JOIN (SELECT *, date_hour AS moment FROM weather_observations) USING (locationid, moment, weather_type)
    WHERE regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(try_cast(text AS DOUBLE))
    GROUP BY ALL
)
SELECT row_id, location, nearest_hour AS date_hour, coalesce(temperature, new_temperature) AS temperature,
    coalesce(humidity, new_humidity) AS humidity, coalesce(windspeed, new_windspeed) AS windspeed,
    list_count([new_temperature, new_humidity, new_windspeed])::INT AS n_gained
FROM rows_with_weather JOIN news USING (location, nearest_hour)
WHERE split = 'train' AND n_gained > 0
