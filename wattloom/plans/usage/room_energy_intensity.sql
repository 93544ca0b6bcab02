-- uses: counted_readings, rename_columns
WITH metered AS (
    SELECT homeid, roomid, sum(total_consumption_wh) / count(DISTINCT date_trunc('hour', timestamp_local)) AS hourly_wh
    FROM counted_readings GROUP BY ALL
)
SELECT build_era, room_type, count(*) AS n_rooms,
    avg(hourly_wh / floorarea) AS mean_intensity, median(hourly_wh / floorarea) AS median_intensity
FROM metered JOIN rename_columns USING (homeid, roomid) LEFT JOIN homes USING (homeid)
WHERE floorarea > 0
GROUP BY ALL
