-- uses: timed_readings
SELECT row_id, timestamp_local, nearest_hour AS date_hour FROM timed_readings
