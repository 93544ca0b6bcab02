-- uses: usable_readings, hourly_weather
SELECT type, (hour(timestamp_local) BETWEEN 7 AND 22)::INT AS is_active, floor(round(temperature, 6))::BIGINT AS degree,
    count(*) AS n_readings, avg(total_consumption_wh) AS mean_wh, stddev_pop(total_consumption_wh) AS stddev_wh
FROM usable_readings JOIN homes USING (homeid) JOIN hourly_weather ON locationid = location AND date_hour = nearest_hour
WHERE temperature IS NOT NULL
GROUP BY ALL
