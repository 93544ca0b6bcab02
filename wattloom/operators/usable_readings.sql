-- uses: timed_readings
SELECT * FROM timed_readings
WHERE homeid IS NOT NULL AND roomid IS NOT NULL AND type IS NOT NULL
    AND timestamp_local IS NOT NULL AND isfinite(total_consumption_wh)
