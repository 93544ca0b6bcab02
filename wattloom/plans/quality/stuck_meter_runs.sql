-- uses: counted_readings
SELECT homeid, roomid, type, min(timestamp_local) AS run_start, max(timestamp_local) AS run_end,
    count(*) AS n_readings, total_consumption_wh AS stuck_wh
FROM (
    SELECT *, row_number() OVER (PARTITION BY homeid, roomid, type ORDER BY timestamp_local)
        - row_number() OVER (PARTITION BY homeid, roomid, type, total_consumption_wh ORDER BY timestamp_local) AS run
    FROM counted_readings
)
GROUP BY homeid, roomid, type, total_consumption_wh, run
HAVING count(*) >= 6 AND total_consumption_wh <> 0
