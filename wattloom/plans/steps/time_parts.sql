-- uses: timed_readings
SELECT row_id, timestamp_local, hour(timestamp_local)::INT AS hour, month(timestamp_local)::INT AS month,
    (isodow(timestamp_local) - 1)::INT AS weekday
FROM timed_readings
