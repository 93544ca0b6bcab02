-- uses: counted_readings
SELECT homeid, timestamp_local::DATE AS day, count(DISTINCT (roomid, type)) AS n_meters, count(*) AS n_readings,
    sum(total_consumption_wh) AS total_wh, max(total_consumption_wh) AS max_wh
FROM counted_readings
GROUP BY ALL
