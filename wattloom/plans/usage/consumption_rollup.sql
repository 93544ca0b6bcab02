-- uses: counted_readings, rename_columns
SELECT (3 - grouping(month) - grouping(location) - grouping(room_type))::INT AS depth, month, location, room_type,
    count(DISTINCT homeid) AS n_homes, count(*) AS n_readings, sum(total_consumption_wh) AS total_wh
FROM (SELECT *, date_trunc('month', timestamp_local)::DATE AS month FROM counted_readings)
LEFT JOIN homes USING (homeid)
LEFT JOIN rename_columns USING (homeid, roomid)
GROUP BY ROLLUP (month, location, room_type)
HAVING count(*) > 0
