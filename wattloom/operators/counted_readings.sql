-- uses: usable_readings
SELECT * FROM usable_readings
QUALIFY row_id = max(row_id) OVER (PARTITION BY homeid, roomid, type, timestamp_local)
