-- uses: weather_observations
SELECT locationid, date_hour,
    first(measure ORDER BY row_id) FILTER (weather_type = 'temperature') AS temperature,
    first(measure ORDER BY row_id) FILTER (weather_type = 'humidity') AS humidity,
    first(measure ORDER BY row_id) FILTER (weather_type = 'windspeed') AS windspeed,
    first(value ORDER BY row_id) FILTER (weather_type = 'conditions') AS conditions,
    min(row_id) FILTER (weather_type = 'temperature') AS temperature_arrival,
    min(row_id) FILTER (weather_type = 'humidity') AS humidity_arrival,
    min(row_id) FILTER (weather_type = 'windspeed') AS windspeed_arrival,
    min(row_id) FILTER (weather_type = 'conditions') AS conditions_arrival
FROM weather_observations
GROUP BY ALL
