-- uses: usable_readings
WITH medians AS (
    SELECT homeid, roomid, type, median(total_consumption_wh) AS median_wh
    FROM usable_readings GROUP BY ALL HAVING count(*) >= 24
), spreads AS (
    SELECT homeid, roomid, type, median_wh, median(abs(total_consumption_wh - median_wh)) AS mad_wh
    FROM usable_readings JOIN medians USING (homeid, roomid, type) GROUP BY ALL
)
SELECT row_id, homeid, roomid, type, timestamp_local, total_consumption_wh, median_wh, mad_wh
FROM usable_readings JOIN spreads USING (homeid, roomid, type)
WHERE total_consumption_wh - median_wh > greatest(10 * mad_wh, 1000)
