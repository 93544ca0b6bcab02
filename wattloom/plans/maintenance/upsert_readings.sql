-- uses: usable_readings
SELECT homeid, roomid, type, timestamp_local, max(row_id) AS row_id, min(row_id) AS first_row_id,
    arg_max(total_consumption_wh, row_id) AS total_consumption_wh
FROM usable_readings
GROUP BY ALL
