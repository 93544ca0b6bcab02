-- uses: hourly_temperatures
SELECT *, sum(degree_days) OVER (PARTITION BY locationid, year(day) ORDER BY day) AS year_to_date
FROM (
    SELECT locationid, date_hour::DATE AS day, count(*)::INT AS n_hours, min(temperature) AS min_temperature,
        avg(temperature) AS mean_temperature, max(temperature) AS max_temperature,
        avg(greatest(20 - temperature, 0)) AS degree_days
    FROM hourly_temperatures
    GROUP BY ALL
)
