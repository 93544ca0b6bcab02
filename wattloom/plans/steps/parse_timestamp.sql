-- uses: timed_readings
SELECT row_id, timestamp_local FROM timed_readings
