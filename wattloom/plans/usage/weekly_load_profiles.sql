-- uses: usable_readings
SELECT hometype, type, (isodow(timestamp_local) - 1)::INT AS weekday, hour(timestamp_local)::INT AS hour,
    count(*) AS n_readings, count(DISTINCT homeid) AS n_homes,
    avg(total_consumption_wh) AS mean_wh, median(total_consumption_wh) AS median_wh
FROM usable_readings LEFT JOIN homes USING (homeid)
GROUP BY ALL
