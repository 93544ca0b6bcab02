-- uses: counted_readings
WITH hours AS (
    SELECT homeid, date_trunc('hour', timestamp_local) AS hour_start, sum(total_consumption_wh) AS wh
    FROM counted_readings GROUP BY ALL
)
SELECT homeid, count(*) AS n_hours, list(wh ORDER BY wh)[(count(*) + 9) // 10] AS standby_wh,
    avg(wh) FILTER (hour(hour_start) BETWEEN 7 AND 22) AS active_mean_wh,
    avg(wh) FILTER (hour(hour_start) NOT BETWEEN 7 AND 22) AS idle_mean_wh
FROM hours
GROUP BY homeid
HAVING count(*) >= 24
