-- uses: time_parts
SELECT row_id, timestamp_local, coalesce(hour BETWEEN 7 AND 22, false)::INT AS is_active FROM time_parts
