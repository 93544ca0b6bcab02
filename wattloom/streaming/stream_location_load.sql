-- uses: counted_readings
SELECT location, date_trunc('hour', timestamp_local) AS hour_start, count(*) AS n_readings,
    sum(total_consumption_wh) AS total_wh
FROM counted_readings LEFT JOIN homes USING (homeid)
GROUP BY ALL
