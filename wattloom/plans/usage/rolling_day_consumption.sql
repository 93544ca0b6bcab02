-- uses: counted_readings
SELECT row_id, homeid, timestamp_local, count(*) OVER last_day AS n_readings,
    sum(total_consumption_wh) OVER last_day AS rolling_wh
FROM counted_readings
WINDOW last_day AS (PARTITION BY homeid ORDER BY timestamp_local RANGE INTERVAL 86399 SECONDS PRECEDING)
