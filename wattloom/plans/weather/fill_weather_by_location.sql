-- uses: rows_with_weather
WITH carried AS (
    SELECT row_id, location, timestamp_local, list_count([temperature, humidity, windspeed]) AS n_observed,
        last_value(temperature IGNORE NULLS) OVER earlier AS temperature,
        last_value(humidity IGNORE NULLS) OVER earlier AS humidity,
        last_value(windspeed IGNORE NULLS) OVER earlier AS windspeed
    FROM rows_with_weather
    WHERE split = 'train'
    WINDOW earlier AS (PARTITION BY location ORDER BY timestamp_local NULLS FIRST, row_id)
)
SELECT * EXCLUDE (n_observed), (list_count([temperature, humidity, windspeed]) - n_observed)::INT AS n_filled
FROM carried
